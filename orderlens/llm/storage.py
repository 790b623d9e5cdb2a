"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import work_dir

#: Whether Spark deletes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHARED: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet beside the session's checkpoints and read it back.

    This cuts the lineage: what follows reads files, so a lost executor costs the rerun of
    its own tasks only, and a table used several times is computed once. The shuffle files
    behind it are not needed any more, so Spark is told to free them as soon as it is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"llm-{name}", fresh=True)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def share_library(spark: SparkSession) -> None:
    """Give the session's Python workers this package, so that it need not be installed on
    the executors. Does nothing from the second call on."""
    context = spark.sparkContext
    if context.applicationId in _SHARED:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="orderlens-package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for path in sorted(package.rglob("*.py")):
            file.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHARED.add(context.applicationId)
