"""Keeping stored order-level tables current without rebuilding unaffected partitions.

A stored table is partitioned by one column (the purchase month for the operations mart). A refresh
recomputes the rows of the orders that may have changed, compares them with the stored rows, and
replaces only the partitions that hold a new, changed or deleted order, in one step (see
``orderlens.sources.versioned``). A job that stops on the way leaves the table as it was, and a rerun
recomputes the same result: refreshing twice equals refreshing once, and equals a full rebuild.

Changed orders come either from the caller (the order ids seen in newly arrived rows, as the
streaming jobs supply them) or, without that, from comparing a full recomputation with the
stored rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import purchase_month
from orderlens.plans.marts import operations_order_mart
from orderlens.session import checkpoint_root
from orderlens.sources.tables import Dataset, MissingInputError
from orderlens.sources.versioned import read_current, replace_partitions

MONTH = "purchase_month"
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def restrict_to_orders(ds: Dataset, order_ids: DataFrame) -> Dataset:
    """The dataset with its order-keyed tables reduced to the given orders (semi-joins);
    dimension tables stay whole."""
    keys = order_ids.select("order_id").distinct()
    frames = {}
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews", "buyers",
                 "merchants", "products", "category_names"):
        try:
            df = ds.table(name)
        except MissingInputError:
            continue
        frames[name] = df.join(keys, "order_id", "left_semi") if name in ORDER_TABLES else df
    return Dataset(frames=frames)


def differing_rows(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows that the two tables don't hold equally often: new, changed and deleted ones.

    One grouping finds both directions, so each row is shuffled once."""
    both = fresh.withColumn("_side", F.lit(1)).unionByName(stored.withColumn("_side", F.lit(-1)))
    return both.groupBy(*fresh.columns).agg(F.sum("_side").alias("_more")).where(F.col("_more") != 0).drop("_more")


def refresh_table(build: Callable[[Dataset], DataFrame], ds: Dataset, path: str,
                  partition_col: str, changed_order_ids: DataFrame | None = None) -> None:
    """Bring the stored table at ``path`` in line with ``build(ds)``, rewriting only the
    partitions of affected orders. ``build`` returns rows keyed by ``order_id`` carrying
    ``partition_col``; it runs once."""
    spark = ds.orders.sparkSession
    checkpoint_root(spark)
    scope = None if changed_order_ids is None else changed_order_ids.select("order_id").distinct()
    fresh = build(ds if scope is None else restrict_to_orders(ds, scope)).checkpoint(eager=True)
    stored = read_current(spark, path, fresh.schema, partition_col)
    stored_in_scope = stored if scope is None else stored.join(scope, "order_id", "left_semi")
    affected = differing_rows(fresh, stored_in_scope).select("order_id", partition_col).distinct().checkpoint(eager=True)
    parts = affected.select(partition_col).distinct().checkpoint(eager=True)
    if parts.isEmpty():
        return
    kept = stored.join(parts, stored[partition_col].eqNullSafe(parts[partition_col]), "left_semi").join(
        affected.select("order_id").distinct(), "order_id", "left_anti")
    changed = fresh.join(affected.select("order_id").distinct(), "order_id", "left_semi")
    replace_partitions(kept.unionByName(changed), path, partition_col, parts)


def mart_with_month(ds: Dataset) -> DataFrame:
    """The operations mart with its purchase month, the stored table's partition column."""
    return operations_order_mart(ds).withColumn(MONTH, purchase_month("order_purchase_timestamp"))


def build_stored_mart(ds: Dataset, path: str) -> None:
    """Store the full operations mart at ``path``, partitioned by purchase month."""
    replace_partitions(mart_with_month(ds), path, MONTH)


def upsert_operations_mart(ds: Dataset, path: str,
                           changed_order_ids: DataFrame | None = None) -> DataFrame:
    """Refresh the stored operations mart at ``path`` from the current tables of ``ds``
    and return the stored rows afterwards."""
    refresh_table(mart_with_month, ds, path, MONTH, changed_order_ids)
    spark = ds.orders.sparkSession
    return read_current(spark, path, mart_with_month(ds).schema, MONTH)
