"""Structured Streaming versions of the mart and reports over arriving order rows.

Sources are folders of Parquet files with the raw tables' columns, read in arrival order
(file modification time); dimension tables are static DataFrames.

Two patterns:

- Row-additive figures (payment totals per type) are a plain streaming aggregation with its
  state in the checkpoint, so every row counts exactly once across restarts.
- Order-level figures (the mart, monthly and per-state reports) depend on all rows of an
  order, which may arrive in any order and arbitrarily late, so no watermark can close them.
  Each micro-batch (``foreachBatch``) stores its raw rows under a folder named by the batch
  id, replacing it on replay, and then works out exactly the orders the batch touched. The mart
  replaces their rows in its stored months (see ``orderlens.plans.incremental``). The reports
  store them beside those of earlier batches, never rewriting these, and aggregate each order's
  latest rows. Progress lives in the query's checkpoint; a restart resumes at the first
  unfinished batch and, since every write is keyed by batch or by order, a replayed batch
  changes nothing.

Each batch takes in all files that wait. A refresh reads the rows stored so far, so its cost hardly depends on
the number of new files, and one batch for each file would make a backlog's cost grow with the square of its
size. ``max_files_per_trigger`` sets a bound where a batch must stay small.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import cents
from orderlens.functions.timestamps import is_malformed, purchase_month
from orderlens.operators.cleaning import parse_order_timestamps, quarantine_malformed_timestamps
from orderlens.operators.rollups import item_facts, payment_facts, review_facts
from orderlens.plans import reports
from orderlens.plans.incremental import MONTH, mart_with_month, refresh_table, restrict_to_orders
from orderlens.plans.marts import delivery_days, is_delayed
from orderlens.sources.schemas import ORDER_TIMESTAMPS, TABLES
from orderlens.sources.tables import Dataset, bind_columns
from orderlens.sources.versioned import read_current, replace_partitions


def read_source(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw table ``name`` from the Parquet files arriving in ``folder``, with numbers that are
    not finite as NULL, as when the table is read at once."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_columns(reader.parquet(folder), name)


def _tagged(stream: DataFrame, name: str) -> DataFrame:
    return stream.select(F.lit(name).alias("source"), F.struct(*TABLES[name].names).alias(name))


def run_order_streams(spark: SparkSession, sources: dict[str, str], static: dict[str, DataFrame],
                      state_dir: str, on_batch: Callable[[Dataset, DataFrame, int], None],
                      max_files_per_trigger: int | None = None) -> None:
    """Run the order-keyed streams in ``sources`` (table name -> folder) to the end of the
    available files, calling ``on_batch(dataset so far, changed order ids, batch id)`` per
    batch.

    Raw rows are kept under ``<state_dir>/raw/<table>/batch_id=<n>``; the query checkpoint is
    ``<state_dir>/checkpoint``.
    """
    state_dir = state_dir.rstrip("/")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        _tagged(read_source(spark, folder, name, max_files_per_trigger), name)
        for name, folder in sources.items()])

    def stored_rows(name: str) -> DataFrame:
        return spark.read.schema(TABLES[name]).parquet(f"{state_dir}/raw/{name}").select(*TABLES[name].names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = []
        for name in sources:
            folder = f"{state_dir}/raw/{name}/batch_id={batch_id}"
            batch.where(F.col("source") == name).select(f"{name}.*").write.mode("overwrite").parquet(folder)
            arrived.append(spark.read.schema(TABLES[name]).parquet(folder).select("order_id"))
        frames = {name: stored_rows(name) for name in sources}
        frames.update(static)
        on_batch(Dataset(frames=frames), reduce(DataFrame.unionByName, arrived), batch_id)

    query = (merged.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_operations_mart(spark: SparkSession, sources: dict[str, str],
                           static: dict[str, DataFrame], state_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Operations mart kept current from order, item, payment and review streams; returns
    the stored mart once the available rows are processed."""
    mart_path = f"{state_dir.rstrip('/')}/operations_order_mart"
    run_order_streams(spark, sources, static, state_dir,
                      lambda ds, changed, _: refresh_table(mart_with_month, ds, mart_path, MONTH,
                                                           changed),
                      max_files_per_trigger)
    schema = mart_with_month(Dataset(frames={
        n: spark.createDataFrame([], TABLES[n]) for n in TABLES})).schema
    return read_current(spark, mart_path, schema, MONTH)


def _trend_rows(ds: Dataset) -> DataFrame:
    """Per order: purchase month and the figures the monthly trend averages."""
    orders = parse_order_timestamps(ds.orders)
    pays = payment_facts(ds.payments)
    revs = review_facts(ds.reviews)
    rows = orders.join(pays, "order_id", "left").join(revs, "order_id", "left")
    return rows.select(
        "order_id", "order_purchase_timestamp",
        F.when(F.col("payment_rows").isNotNull(), F.coalesce("payment_value", F.lit(0.0)))
        .alias("payment_value"),
        "review_score", is_delayed().alias("is_delayed"), delivery_days().alias("delivery_days"))


def _state_rows(ds: Dataset) -> DataFrame:
    """Per order: buyer state and the figures the per-state delivery report uses."""
    orders = parse_order_timestamps(ds.orders).join(
        ds.buyers.select("customer_id", "customer_state"), "customer_id", "left")
    rows = orders.join(item_facts(ds.items), "order_id", "left")
    return rows.select(
        "order_id", "customer_state", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date", "freight")


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Of each order the rows that the last batch touching it has stored."""
    latest = F.max("batch_id").over(Window.partitionBy("order_id"))
    return rows.withColumn("_latest", latest).where("batch_id = _latest").drop("batch_id", "_latest")


def _refresh_report(build: Callable[[Dataset], DataFrame], ds: Dataset, changed: DataFrame,
                    batch_id: int, base: str, aggregate: Callable[[DataFrame], DataFrame],
                    group_key: Column, out_path: str) -> None:
    """Store the per-order rows of the changed orders as those of this batch, then replace the report by
    ``aggregate`` of all orders. ``group_key`` names the folder of each of its rows."""
    rows_path = f"{base}/order_rows/data"
    fresh = build(restrict_to_orders(ds, changed))
    fresh.write.mode("overwrite").parquet(f"{rows_path}/batch_id={batch_id}")
    stored = ds.orders.sparkSession.read.schema(fresh.schema.add("batch_id", "long")).parquet(rows_path)
    replace_partitions(aggregate(_latest_rows(stored)).withColumn("_group", group_key), out_path, "_group")


def stream_monthly_trend(spark: SparkSession, sources: dict[str, str],
                         static: dict[str, DataFrame], state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly trend kept current from order, payment and review streams; late orders
    update the month of their purchase time however late they arrive."""
    base = state_dir.rstrip("/")
    out_path = f"{base}/monthly_trend"
    schema = _trend_rows(_empty(spark)).schema

    def on_batch(ds: Dataset, changed: DataFrame, batch_id: int) -> None:
        _refresh_report(_trend_rows, ds, changed, batch_id, base, reports.monthly_trend, F.col(MONTH), out_path)

    run_order_streams(spark, sources, static, state_dir, on_batch, max_files_per_trigger)
    return _read_groups(spark, out_path, reports.monthly_trend(
        spark.createDataFrame([], schema))).orderBy(MONTH)


def stream_state_delivery(spark: SparkSession, sources: dict[str, str],
                          static: dict[str, DataFrame], state_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-state delivery performance kept current from order and item streams."""
    base = state_dir.rstrip("/")
    out_path = f"{base}/state_delivery"
    schema = _state_rows(_empty(spark)).schema

    def on_batch(ds: Dataset, changed: DataFrame, batch_id: int) -> None:
        # The hex text keeps every stored value (case, spaces, NULL) distinct and safe as a folder name.
        _refresh_report(_state_rows, ds, changed, batch_id, base, reports.state_delivery_performance,
                        F.hex("customer_state"), out_path)

    run_order_streams(spark, sources, static, state_dir, on_batch, max_files_per_trigger)
    empty = reports.state_delivery_performance(spark.createDataFrame([], schema))
    return _read_groups(spark, out_path, empty).orderBy(
        F.desc("orders"), F.asc_nulls_last("customer_state"))


def _empty(spark: SparkSession) -> Dataset:
    return Dataset(frames={n: spark.createDataFrame([], TABLES[n]) for n in TABLES})


def _read_groups(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    schema = like.withColumn("_group", F.lit(None).cast("string")).schema
    return read_current(spark, path, schema, "_group").select(*like.columns)


def stream_payment_summary(spark: SparkSession, folder: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per payment type totals from a payment stream, as a streaming aggregation.

    The running counts and exact cent sums live in the checkpointed state, so each stored
    row counts once, exact repeats included; each batch replaces the result folder.
    """
    base = state_dir.rstrip("/")
    stream = read_source(spark, folder, "order_payments", max_files_per_trigger)
    totals = stream.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(cents("payment_value")).alias("value_cents"),
        F.sum("payment_installments").alias("installments_sum"),
        F.count("payment_installments").alias("installments_n"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/payment_summary")

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    out = spark.read.parquet(f"{base}/payment_summary")
    return out.select(
        "payment_type", "transactions", (F.col("value_cents") / 100.0).alias("value"),
        (F.col("installments_sum") / F.col("installments_n")).alias("avg_installments"),
    ).orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("payment_type"))


def stream_timestamp_quarantine(spark: SparkSession, folder: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Route arriving orders: rows with a malformed lifecycle timestamp, with the raw row
    alongside, to ``<state_dir>/quarantine``; all others, typed, to ``<state_dir>/orders``.

    Two file-sink queries over the same source, each with its own checkpoint: the file sink
    commits each batch once, and the two filters are complements, so every order lands in
    exactly one table. Returns the quarantine's content.
    """
    base = state_dir.rstrip("/")
    stream = read_source(spark, folder, "shop_orders", max_files_per_trigger)
    bad = quarantine_malformed_timestamps(stream, keep_raw=True)
    clean = _clean_orders(stream)
    queries = [
        bad.writeStream.format("parquet").option("path", f"{base}/quarantine")
        .option("checkpointLocation", f"{base}/checkpoint_quarantine")
        .trigger(availableNow=True).start(),
        clean.writeStream.format("parquet").option("path", f"{base}/orders")
        .option("checkpointLocation", f"{base}/checkpoint_orders")
        .trigger(availableNow=True).start(),
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(f"{base}/quarantine").select("order_id", "bad_columns",
                                                            "bad_count")


def _clean_orders(stream: DataFrame) -> DataFrame:
    clean = ~reduce(lambda a, b: a | b, [is_malformed(c) for c in ORDER_TIMESTAMPS])
    return parse_order_timestamps(stream.where(clean))
