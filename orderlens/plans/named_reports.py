"""User-given reports: named SQL queries over the operations mart, one result file per name."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from orderlens.plans import marts
from orderlens.session import work_dir
from orderlens.sources.sinks import write_csv
from orderlens.sources.tables import load_dataset

MART = "operations_order_mart"

_REVIEWED = f"FROM {MART} WHERE delivered AND review_score IS NOT NULL"
_RATES = "avg(if(low_review, 1D, 0D)) AS low_review_rate, avg(if(late, 1D, 0D)) AS delay_rate"

#: The reports that are made unless others are given.
STANDARD_REPORTS = {
    "delay_review_impact": f"""
        SELECT if(late, 'late_delivery', 'on_time_or_early') AS segment, count(*) AS orders,
          avg(if(low_review, 1D, 0D)) AS low_review_rate, avg(review_score) AS avg_review_score,
          avg(delivery_days) AS avg_delivery_days
        {_REVIEWED} GROUP BY 1 ORDER BY low_review_rate DESC, segment""",
    "route_comparison": f"""
        SELECT if(cross_state, 'cross_state', 'same_state') AS route_type, count(*) AS orders,
          avg(delivery_days) AS avg_delivery_days, avg(freight) AS avg_freight,
          avg(if(late, 1D, 0D)) AS delay_rate, avg(if(low_review, 1D, 0D)) AS low_review_rate
        {_REVIEWED} GROUP BY 1""",
    "category_hotspots": f"""
        SELECT primary_category, count(*) AS orders, {_RATES}, avg(freight) AS avg_freight,
          avg(delivery_days) AS avg_delivery_days
        {_REVIEWED} GROUP BY primary_category HAVING count(*) >= 100
        ORDER BY count_if(low_review) DESC, primary_category ASC NULLS LAST LIMIT 20""",
    "seller_complexity": f"""
        SELECT if(sellers_count > 1, 'multi_seller', 'single_seller') AS seller_complexity,
          count(*) AS orders, {_RATES}, avg(delivery_days) AS avg_delivery_days
        {_REVIEWED} GROUP BY 1""",
}


class ReportError(ValueError):
    """A report can't be made; the message names it."""


@contextmanager
def _naming(report: str) -> Iterator[None]:
    try:
        yield
    except PySparkException as exc:
        raise ReportError(f"report {report} failed: {exc}") from exc


def _write_result(result: DataFrame, path: str) -> tuple[int, str]:
    """Write a query's result as CSV; returns its number of rows and its header.

    Types that CSV lacks are written as JSON. The rows are counted while they are written. An order
    that the query asks for holds within and across the files in order of their names.
    """
    plain = result.select(*[
        F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))
        else F.col(f"`{f.name}`") for f in result.schema.fields])
    seen = Observation()
    plain = plain.observe(seen, F.count(F.lit(1)).alias("rows"))
    write_csv(plain, path)
    rows = seen.get["rows"]
    if not rows:  # Spark writes no header where there is no partition
        write_csv(result.sparkSession.createDataFrame([], plain.schema).coalesce(1), path)
    return rows, ",".join(result.columns)


def named_reports_export(spark: SparkSession, data_dir: str, reports: dict[str, str] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Run named queries over the operations mart and write each result as CSV under its name.

    ``reports`` maps a report's name to Spark SQL that reads the mart as ``operations_order_mart``;
    without it, four standard reports are run. Every query is parsed before any of them runs, and a
    query that fails is a :class:`ReportError` naming its report. The mart is stored once for all
    reports, under a view of this run's own session, so nothing leaks into or from the caller's
    views. Results replace earlier ones of the same name, and an empty one still has its header.
    Returns report, rows and header (column names joined by commas).
    """
    out = (out_dir or work_dir(spark, "named_reports")).rstrip("/")
    chosen = STANDARD_REPORTS if reports is None else reports
    for name in chosen:
        if not re.fullmatch(r"[\w][\w .-]*", name):
            raise ReportError(f"report name {name!r} can't name a file")
    mart = marts.operations_order_mart(load_dataset(spark, data_dir).validate())
    stored = f"{work_dir(spark, 'named_reports_mart', fresh=True)}/{MART}"
    # An own session has its own views and settings but shares the cluster.
    session = spark.newSession()
    for key in ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.createDataFrame([], mart.schema).createOrReplaceTempView(MART)
    for name, query in chosen.items():
        with _naming(name):
            session.sql(query).schema
    mart.write.parquet(stored)
    session.read.schema(mart.schema).parquet(stored).createOrReplaceTempView(MART)
    written = []
    for name, query in chosen.items():
        with _naming(name):
            written.append((name, *_write_result(session.sql(query), f"{out}/{name}")))
    return spark.createDataFrame(written, "report string, rows bigint, header string")
