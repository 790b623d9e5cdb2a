"""Loading the raw tables by name with declared types."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from orderlens.sources.schemas import TABLES


class MissingInputError(ValueError):
    """A required table or column is absent; the message names it."""


def bind_columns(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Select the declared columns of table ``name`` by name and cast them to declared types.

    Extra columns and another column order change nothing; a missing column is an error
    naming the table and the column. Numbers that are not finite become NULL.
    """
    schema = schema or TABLES[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingInputError(f"table {name} lacks column(s): {', '.join(missing)}")
    return df.select(*[
        _finite(F.col(f"`{present[f.name.lower()]}`").cast(f.dataType), f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _finite(value: Column, kind: DataType) -> Column:
    """``value`` with NaN and infinite numbers as NULL."""
    if not isinstance(kind, (DoubleType, FloatType)):
        return value
    return F.when(F.abs(value) < float("inf"), value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared columns.

    A missing table is an error naming it. Parquet keeps free text byte for byte, so
    multi-line review messages stay one row each.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"table {name} is missing at {path}") from exc
    return bind_columns(df, name)


class Dataset:
    """The eight raw marketplace tables, typed and bound by name.

    Built from a folder, each table is read on first use, so a query only opens the tables
    it needs; :meth:`validate` reads every table up front for jobs that must fail before any
    work when an input is missing.
    """

    def __init__(self, spark: SparkSession | None = None, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self._spark, self._dir = spark, data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._spark is None:
                raise MissingInputError(f"table {name} is missing")
            self._frames[name] = read_table(self._spark, self._dir, name)
        return self._frames[name]

    def validate(self) -> "Dataset":
        for name in TABLES:
            self.table(name)
        return self

    orders = property(lambda self: self.table("shop_orders"))
    items = property(lambda self: self.table("order_items"))
    payments = property(lambda self: self.table("order_payments"))
    reviews = property(lambda self: self.table("order_reviews"))
    buyers = property(lambda self: self.table("buyers"))
    merchants = property(lambda self: self.table("merchants"))
    products = property(lambda self: self.table("products"))
    category_names = property(lambda self: self.table("category_names"))


def load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """The eight tables of ``data_dir``, each read when first used."""
    return Dataset(spark, data_dir)


def dataset_from_frames(frames: dict[str, DataFrame]) -> Dataset:
    """A Dataset over DataFrames keyed by table name, each bound by column name."""
    return Dataset(frames={name: bind_columns(df, name) for name, df in frames.items()})


def raw_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw table: its name and the number of stored rows, repeats included.

    Every table is bound and checked before counting, so a missing table or column fails the
    job with its name. The counts run as one Spark job over a union of per-table counts.
    """
    ds = load_dataset(spark, data_dir).validate()
    counts = [
        ds.table(table).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "rows")
        for table in TABLES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out

