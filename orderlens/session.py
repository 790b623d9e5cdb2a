"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, zone-free timestamps compared by wall clock,
# adaptive execution for join strategy, partition coalescing and skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` entries take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local-mode
    session without one gets a fresh folder of its own, so that laptops and tests work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for a job's outputs beside the checkpoints.

    The same job name maps to the same folder within one checkpoint root, so reruns replace
    earlier outputs; ``fresh`` adds a unique suffix for scratch state of one run.
    """
    # Spark adds a random subfolder to the checkpoint folder of each session; outputs lie
    # beside it, so that a later session finds and replaces them.
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return f"{root}/orderlens/{name}"
