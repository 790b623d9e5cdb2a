"""What each column of a set of tables holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PROFILE = "table_name string, column_name string, rows bigint, filled bigint, distinct_values bigint, characters bigint"


def _values(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, value) for every cell; adding 0 makes -0.0 equal to 0.0."""
    cells = [F.struct(F.lit(f.name).alias("column_name"), (
        F.col(f.name) if isinstance(f.dataType, StringType) else (F.col(f.name) + 0).cast("string")).alias("value"))
        for f in df.schema.fields]
    return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells)))


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: rows, non-NULL values, exact number of different ones, and total
    length of text values in code points (NULL for number columns, 0 when none is filled).

    Each table is read once, whatever its number of columns: cells are first counted per
    column and value, where copies of frequent values combine before the shuffle, and these counts
    are then summed per column. A table without rows has zeros.
    """
    cells = reduce(DataFrame.unionByName, [_values(df, name) for name, df in tables.items()])
    counts = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("length"))
    columns = spark.createDataFrame(
        [(name, f.name, isinstance(f.dataType, StringType)) for name, df in tables.items() for f in df.schema.fields],
        "table_name string, column_name string, is_text boolean")
    nothing = F.lit(0).cast("bigint")
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, nothing).alias(c) for c in ("rows", "filled", "distinct_values")],
        F.when(F.col("is_text"), F.coalesce("length", nothing)).alias("characters"))
