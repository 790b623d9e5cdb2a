"""Which orders will arrive late, judged by what is known at purchase.

The model is gradient-boosted trees, trained on the earlier deliveries, tested on the latest ones and
applied to the orders still under way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import exactly, false_if_null
from orderlens.operators.cleaning import parse_order_timestamps
from orderlens.operators.enrich import item_enrichment
from orderlens.operators.rollups import payment_facts
from orderlens.plans.chronology import bought_latest
from orderlens.plans.marts import DELIVERED, ESTIMATED, PURCHASED, delay_days, promised_days
from orderlens.plans.metrics import classification_metrics
from orderlens.session import work_dir
from orderlens.sources.sinks import write_csv
from orderlens.sources.tables import Dataset, load_dataset

TEST_SHARE = 0.20
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")

NUMERIC = ("promised_days", "purchase_weekday", "purchase_hour", "purchase_day_of_year", "items", "sellers",
           "price", "freight", "weight_g", "volume_cm3", "payment_value", "payment_installments")
CATEGORICAL = ("customer_state", "seller_state", "route", "category", "primary_payment_type")
#: Levels with fewer training orders than this share one, which keeps the number of levels bounded by the
#: share of orders each must have.
MIN_LEVEL_SHARE = 0.002
UNKNOWN = "\0unknown"


def purchase_features(ds: Dataset) -> DataFrame:
    """One row per order with what the shop knows when it is placed.

    From the order itself only its buyer, purchase time and promised date are read, so nothing that
    happens later can reach the model. Missing numbers are -1; they are a case of their own to a tree.
    """
    orders = parse_order_timestamps(ds.orders).select("order_id", "customer_id", PURCHASED, ESTIMATED)
    sizes = ds.products.select("product_id", "product_weight_g", (
        F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"))
    items = item_enrichment(ds.items, ds.products, ds.category_names, ds.merchants).join(sizes, "product_id", "left")
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.size(F.collect_set("seller_id")).alias("sellers"),
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight_g"), F.sum("volume").alias("volume_cm3"),
        F.mode("seller_state", deterministic=True).alias("seller_state"),
        F.mode("category", deterministic=True).alias("category"))
    paid = payment_facts(ds.payments).select("order_id", "payment_value", "payment_installments", "primary_payment_type")
    rows = (orders.join(ds.buyers.select("customer_id", "customer_state"), "customer_id", "left")
            .join(basket, "order_id", "left").join(paid, "order_id", "left")
            .withColumns({
                "promised_days": promised_days(), "purchase_weekday": F.weekday(PURCHASED),
                "purchase_hour": F.hour(PURCHASED), "purchase_day_of_year": F.dayofyear(PURCHASED),
                "route": F.concat_ws(">", "seller_state", "customer_state")}))
    return rows.select("order_id",
                       *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC],
                       *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL])


def order_parts(ds: Dataset) -> DataFrame:
    """order_id, part and late: ``train`` and ``test`` for finished orders, ``open`` for those under way.

    Finished orders were delivered and have all three times; the 20 % purchased last are for testing.
    ``late`` is NULL for open orders, and all others are left out.
    """
    orders = parse_order_timestamps(ds.orders)
    is_finished = (exactly("order_status", "delivered") & F.col(DELIVERED).isNotNull()
                   & F.col(PURCHASED).isNotNull() & F.col(ESTIMATED).isNotNull())
    is_test = bought_latest(orders.where(is_finished), TEST_SHARE)
    part = F.when(is_finished, F.when(is_test, "test").otherwise("train")).when(
        F.col("order_status").isin(*OPEN_STATUSES), "open")
    return orders.select("order_id", part.alias("part"),
                         F.when(is_finished, false_if_null(delay_days() > 0)).alias("late")).where("part IS NOT NULL")


def _with_common_levels(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with levels that are rare in ``train`` or missing there replaced by one."""
    cells = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in CATEGORICAL])))
    least = max(2, train.count() * MIN_LEVEL_SHARE)
    common: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for row in cells.groupBy("feature", "level").count().where(F.col("count") >= least).collect():
        common[row.feature].append(row.level)  # at most 1 / MIN_LEVEL_SHARE levels a feature
    return rows.withColumns({c: F.when(F.col(c).isin(levels), F.col(c)).otherwise(UNKNOWN) if levels else F.lit(UNKNOWN)
                             for c, levels in common.items()})


def score_risk(orders: DataFrame, rounds: int = 30, depth: int = 4, seed: int = 42) -> DataFrame:
    """Test and open orders with ``risk``, from a model fitted on the training orders alone.

    ``orders`` has part, late and the features of every order, stored. Without training orders of both
    kinds the risk is their share of late ones, or one half if there are none.
    """
    train = orders.where("part = 'train'")
    others = orders.where("part != 'train'")
    kinds = {r.late: r.n for r in train.groupBy("late").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) < 2:
        share = kinds.get(True, 0) / sum(kinds.values()) if kinds else 0.5
        return others.select("order_id", "part", "late", F.lit(float(share)).alias("risk"))
    ready = _with_common_levels(orders, train)
    coded = [f"{c}_code" for c in CATEGORICAL]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*NUMERIC, *coded], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=0.1,
                      subsamplingRate=0.8, minInstancesPerNode=20, seed=seed, maxBins=int(1 / MIN_LEVEL_SHARE) + 2),
    ]).fit(ready.where("part = 'train'").withColumn("label", F.col("late").cast("double")))
    scored = model.transform(ready.where("part != 'train'"))
    return scored.select("order_id", "part", "late", vector_to_array("probability")[1].alias("risk"))


def late_delivery_risk_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, test and apply the model: order_id, part, late and risk for every test and open order.

    Writes the scored orders to ``<out_dir>/order_risks`` as Parquet and the model's test metrics to
    ``<out_dir>/model_metrics`` as CSV.
    """
    out = (out_dir or work_dir(spark, "late_delivery_risk")).rstrip("/")
    ds = load_dataset(spark, data_dir)
    prepared = order_parts(ds).join(purchase_features(ds), "order_id")
    path = f"{work_dir(spark, 'late_delivery_features', fresh=True)}/orders"
    # Trees draw samples by partition, so the rows get a fixed place.
    prepared.repartition("order_id").sortWithinPartitions("order_id").write.parquet(path)
    score_risk(spark.read.schema(prepared.schema).parquet(path)).write.mode("overwrite").parquet(f"{out}/order_risks")
    risks = spark.read.schema("order_id string, part string, late boolean, risk double").parquet(f"{out}/order_risks")
    test = risks.where("part = 'test'").select(F.col("late").cast("int").alias("label"), F.col("risk").alias("probability"))
    metrics = classification_metrics(test).select(F.lit("late_delivery").alias("preset"), "*")
    write_csv(metrics, f"{out}/model_metrics", single_file=True)
    return risks
