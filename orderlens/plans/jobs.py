"""End-to-end batch jobs: each reads the raw tables, writes its artifacts and returns a
manifest with one row per artifact and the number of rows written.

The mart a job reuses is written once as a stored table and read back, which cuts its
lineage: later reports and training read materialised rows instead of recomputing the
joins. Every output is replaced on rerun, so two runs leave the same files as one. Inputs are
checked before anything is written, so a missing table fails the job with its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import purchase_month
from orderlens.operators.profile import column_profile
from orderlens.plans import features, marts, models, reports
from orderlens.session import checkpoint_root, work_dir
from orderlens.sources.sinks import count_rows, read_csv_table, store_table, write_by_month, write_csv
from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import Dataset, dataset_from_frames, load_dataset


def _manifest(spark: SparkSession, rows: list[tuple[str, int]], key: str = "artifact") -> DataFrame:
    return spark.createDataFrame(rows, f"{key} string, rows bigint")


def _write_report(df: DataFrame, path: str) -> int:
    write_csv(df, path, single_file=True)
    return count_rows(df.sparkSession.read.option("header", True).csv(path))


def analytics_build_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rf_trees: int | None = None) -> DataFrame:
    """The operations build: mart, three reports and the two operations models.

    Writes ``order_level_mart`` as CSV and as the stored table ``order_level_mart``, the
    reports ``delay_review_impact``, ``category_hotspots`` and ``route_comparison``, and
    ``model_metrics`` labelled with the preset ``operations``.
    """
    out = (out_dir or work_dir(spark, "analytics_build")).rstrip("/")
    ds = load_dataset(spark, data_dir).validate()
    mart = store_table(marts.operations_order_mart(ds), "order_level_mart",
                       f"{out}/tables/order_level_mart")
    write_csv(mart, f"{out}/order_level_mart")
    rows = [("order_level_mart", count_rows(mart))]
    for name, report in (("delay_review_impact", reports.delay_review_impact),
                         ("category_hotspots", reports.category_hotspots),
                         ("route_comparison", reports.route_comparison)):
        rows.append((name, _write_report(report(mart), f"{out}/{name}")))
    metrics = models.compare_models(features.operations_features(mart), features.OPERATIONS,
                                    rf_trees=rf_trees)
    metrics = metrics.withColumn("preset", F.lit(features.OPERATIONS.name))
    rows.append(("model_metrics", _write_report(metrics, f"{out}/model_metrics_operations")))
    return _manifest(spark, rows)


def experience_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review job: review mart (not written), executive summary and the two review
    models, with metrics labelled with the preset ``review``."""
    out = (out_dir or work_dir(spark, "experience_model")).rstrip("/")
    checkpoint_root(spark)
    ds = load_dataset(spark, data_dir).validate()
    mart = marts.review_order_mart(ds).checkpoint(eager=True)
    rows = [("executive_summary",
             _write_report(reports.executive_summary(ds, mart), f"{out}/executive_summary"))]
    metrics = models.compare_models(features.review_features(ds, mart), features.REVIEW)
    metrics = metrics.withColumn("preset", F.lit(features.REVIEW.name))
    rows.append(("model_metrics", _write_report(metrics, f"{out}/model_metrics_review")))
    return _manifest(spark, rows)


def csv_dataset_import(spark: SparkSession, csv_dir: str, out_dir: str | None = None,
                       files: dict[str, str] | None = None) -> DataFrame:
    """Import the eight raw tables from CSV exports and profile their columns.

    Table ``name`` is read from ``<csv_dir>/<name>.csv`` (a file or a folder of files), or from
    the path that ``files`` gives for it, and stored as ``<out_dir>/<name>.parquet``, from where every
    other job reads it. Tables of an earlier import are replaced. All files are opened before
    anything is written, so a missing one fails the job with its name and changes nothing.
    """
    out = (out_dir or work_dir(spark, "csv_import")).rstrip("/")
    paths = {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in TABLES} | (files or {})
    tables = {name: read_csv_table(spark, paths[name], name, multi_line=True) for name in TABLES}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    ds = load_dataset(spark, out)
    return column_profile(spark, {name: ds.table(name) for name in TABLES})


#: The tables that the mart views read.
VIEW_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "buyers")


def register_raw_tables(spark: SparkSession, data_dir: str,
                        names: tuple[str, ...] = VIEW_TABLES) -> Dataset:
    """Register raw tables as temporary views named after the tables."""
    ds = load_dataset(spark, data_dir)
    for name in names:
        ds.table(name).createOrReplaceTempView(name)
    return dataset_from_frames({name: spark.table(name) for name in names})


def sql_views_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL workflow: raw tables and the two mart views registered by name, and the
    delivery and review-risk reports run over the base view.

    The views are definitions over the registered tables (nothing is stored), replaced on
    rerun.
    """
    ds = register_raw_tables(spark, data_dir)
    marts.base_order_mart(ds).createOrReplaceTempView("base_order_mart")
    marts.experience_order_mart(ds).createOrReplaceTempView("experience_order_mart")
    base = spark.table("base_order_mart")
    objects = {
        "base_order_mart": base,
        "experience_order_mart": spark.table("experience_order_mart"),
        "state_delivery_performance": reports.state_delivery_performance(base),
        "review_risk_profile": reports.review_risk_profile(base),
    }
    return _manifest(spark, [(k, count_rows(v)) for k, v in objects.items()], key="object")


def dashboard_exports_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six dashboard tables, from one stored review mart, as CSV files."""
    out = (out_dir or work_dir(spark, "dashboard_exports")).rstrip("/")
    ds = load_dataset(spark, data_dir).validate()
    mart = store_table(marts.review_order_mart(ds), "review_order_mart",
                       f"{out}/tables/review_order_mart")
    trained = models.train_models(features.review_features(ds, mart), features.REVIEW,
                                  logistic=False)
    outputs = {
        "monthly_trend": reports.monthly_trend(mart),
        "payment_summary": reports.payment_summary(ds.payments),
        "top_categories": reports.top_categories(ds, mart),
        "item_route_summary": reports.item_route_summary(ds, mart),
        "executive_summary_extended": reports.executive_summary_extended(ds, mart),
        "feature_importance": models.feature_importance(trained),
    }
    rows = [(name, _write_report(df, f"{out}/{name}")) for name, df in outputs.items()]
    return _manifest(spark, rows)


def mart_partitioned_export(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the operations mart with one folder per purchase month (orders without a
    parsable purchase time in the NULL folder), replacing only the months written.

    Returns one row per folder written with its number of mart rows.
    """
    out = (out_dir or work_dir(spark, "mart_by_month")).rstrip("/")
    checkpoint_root(spark)
    mart = marts.operations_order_mart(load_dataset(spark, data_dir).validate())
    mart = mart.withColumn("purchase_month", purchase_month("order_purchase_timestamp"))
    mart = mart.checkpoint(eager=True)
    write_by_month(mart, f"{out}/operations_order_mart")
    written = spark.read.schema(mart.schema).parquet(f"{out}/operations_order_mart")
    months = mart.select("purchase_month").distinct()
    return (written.join(months, written["purchase_month"].eqNullSafe(months["purchase_month"]),
                         "left_semi")
            .groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("purchase_month").cast("string").alias("purchase_month"), "rows"))
