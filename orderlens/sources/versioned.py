"""Partitioned tables whose changes take effect in one step.

New rows go to a folder of their own, ``data/version=<name>/<column>=<value>``, and never replace
files. What the table holds is said by the last line of ``log``: for each value of the partition column, the
version to read. A change adds one such line, as one file, after all its rows are stored. So a job may stop
at any point: readers see the table before the change or after it, and a rerun starts from there.

Versions that are no longer current stay until someone removes them. One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_LOG = "number long, partitions array<struct<value: string, version: string>>"


def _last_change(spark: SparkSession, path: str) -> tuple[int, dict[str | None, str]]:
    """Number of the last change, and the current version by partition value."""
    try:
        last = spark.read.schema(_LOG).json(f"{path}/log").orderBy(F.desc("number")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, {p.value: p.version for p in last.partitions}) if last else (0, {})


def current_versions(spark: SparkSession, path: str) -> dict[str | None, str]:
    """The version in which each partition value's rows are stored."""
    return _last_change(spark, path.rstrip("/"))[1]


def _commit(spark: SparkSession, path: str, number: int, versions: dict[str | None, str]) -> None:
    line = spark.createDataFrame([(number, list(versions.items()))], _LOG)
    line.coalesce(1).write.mode("append").json(f"{path}/log")


def replace_partitions(df: DataFrame, path: str, column: str, values: DataFrame | None = None) -> None:
    """Make ``df`` the content of the partitions in ``values`` (one column, ``column``), and leave the others as
    they are. A listed partition without rows goes. Without ``values``, ``df`` becomes the whole table.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    number, versions = _last_change(spark, path)
    if values is None:
        versions = {}
    else:
        replaced = {r[0] for r in values.select(column).distinct().collect()}  # values of one column, as folders
        versions = {value: version for value, version in versions.items() if value not in replaced}
    version = f"{number + 1:09d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/data/version={version}"
    df.write.partitionBy(column).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder).select(column).distinct()
    versions |= {r[0]: version for r in written.collect()}
    _commit(spark, path, number + 1, versions)


def read_current(spark: SparkSession, path: str, schema: StructType, column: str) -> DataFrame:
    """The table as of its last change; no rows if nothing was stored yet."""
    path = path.rstrip("/")
    versions = current_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).option(
        "basePath", f"{path}/data").parquet(*[f"{path}/data/version={v}" for v in sorted(set(versions.values()))])
    # A filter on the two folder levels, so files of replaced partitions are not opened.
    current = [(F.col("version") == version) & F.col(column).eqNullSafe(F.lit(value)) for value, version in versions.items()]
    return stored.where(reduce(lambda a, b: a | b, current)).select(*schema.names)
