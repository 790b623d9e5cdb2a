"""Refreshing a stored mart: equal to a full rebuild, idempotent, touching only affected
months."""

from __future__ import annotations

import pytest
from compare import diff_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlens.plans import incremental
from orderlens.sources import versioned
from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import Dataset, load_dataset
from orderlens.sources.versioned import current_versions


MONTH = "2017-11"


def _earlier(ds: Dataset) -> Dataset:
    """The tables before the orders of one month were placed or reviewed: half of that
    month's orders missing and all of its reviews not yet written."""
    frames = {name: ds.table(name) for name in TABLES}
    in_month = F.substring(F.trim("order_purchase_timestamp"), 1, 7) == MONTH
    month_orders = ds.orders.where(in_month).select("order_id")
    frames["shop_orders"] = ds.orders.where(~in_month | (F.abs(F.xxhash64("order_id")) % 2 == 0))
    frames["order_reviews"] = ds.reviews.join(month_orders, "order_id", "left_anti")
    return Dataset(frames=frames)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_equals_rebuild_and_is_idempotent(spark, small_dir, tmp_path):
    current = load_dataset(spark, small_dir)
    path = str(tmp_path / "mart")
    incremental.build_stored_mart(_earlier(current), path)
    before = current_versions(spark, path)
    once = _rows(incremental.upsert_operations_mart(current, path))
    rebuilt = _rows(incremental.mart_with_month(current))
    assert diff_rows(once, rebuilt) == []
    twice = _rows(incremental.upsert_operations_mart(current, path))
    assert diff_rows(twice, rebuilt) == []
    # Only the changed month was rewritten.
    after = current_versions(spark, path)
    assert {m for m in after if after[m] != before.get(m)} == {MONTH}


@pytest.mark.parametrize("where", ["_commit", "write"])
def test_a_stop_leaves_every_order(spark, small_dir, tmp_path, monkeypatch, where):
    """Stopped while rows are written or before they take effect, the table stays whole, and a rerun with
    the same changed orders ends like one that was not stopped."""
    current = load_dataset(spark, small_dir)
    earlier, path = _earlier(current), str(tmp_path / "mart")
    incremental.build_stored_mart(earlier, path)
    before = _rows(incremental.mart_with_month(earlier))
    changed = current.reviews.select("order_id").unionByName(current.orders.select("order_id"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if where == "write":
            patch.setattr(DataFrameWriter, "parquet", stop)
        else:
            patch.setattr(versioned, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.upsert_operations_mart(current, path, changed)
    schema = incremental.mart_with_month(current).schema
    assert diff_rows(_rows(versioned.read_current(spark, path, schema, incremental.MONTH)), before) == []
    got = _rows(incremental.upsert_operations_mart(current, path, changed))
    assert diff_rows(got, _rows(incremental.mart_with_month(current))) == []


def test_partition_values_of_any_text(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "n int, part string"
    values = ["a", "A", None, "x/y=z", "é ", "2017-01", "01"]
    versioned.replace_partitions(spark.createDataFrame([(i, v) for i, v in enumerate(values)], schema), path, "part")
    change = spark.createDataFrame([(10, "a"), (11, "new")], schema)
    gone = spark.createDataFrame([("a",), ("new",), (None,), ("never",)], "part string")
    versioned.replace_partitions(change, path, "part", gone)
    found = {tuple(r) for r in versioned.read_current(spark, path, change.schema, "part").collect()}
    assert found == {(10, "a"), (11, "new"), *((i, v) for i, v in enumerate(values) if v not in ("a", None))}
    versioned.replace_partitions(change.limit(0), path, "part")
    assert versioned.read_current(spark, path, change.schema, "part").count() == 0


def test_refresh_with_changed_ids(spark, small_dir, tmp_path):
    current = load_dataset(spark, small_dir)
    earlier = _earlier(current)
    path = str(tmp_path / "mart_ids")
    incremental.build_stored_mart(earlier, path)
    changed = current.orders.select("order_id").exceptAll(earlier.orders.select("order_id")) \
        .unionByName(current.reviews.select("order_id"))
    got = _rows(incremental.upsert_operations_mart(current, path, changed))
    assert diff_rows(got, _rows(incremental.mart_with_month(current))) == []


def test_a_month_may_lose_its_last_order(spark, small_dir, tmp_path):
    """Deleted orders go although nothing is left to write to their month; a corrected purchase
    time does not leave the order in its old month."""
    path = str(tmp_path / "mart")
    current = load_dataset(spark, small_dir)
    incremental.build_stored_mart(current, path)
    frames = {name: current.table(name) for name in TABLES}
    month = F.substring(F.trim("order_purchase_timestamp"), 1, 7)
    frames["shop_orders"] = current.orders.where(month != MONTH)
    without = Dataset(frames=frames)
    got = _rows(incremental.upsert_operations_mart(without, path))
    assert diff_rows(got, _rows(incremental.mart_with_month(without))) == []
    assert incremental.upsert_operations_mart(current, path).count() == current.orders.count()


def test_rows_are_compared_in_one_shuffle(spark):
    schema = "order_id string, gmv double"
    fresh = spark.createDataFrame([("same", None), ("new", 1.0), ("changed", 2.0), ("twice", 3.0), ("twice", 3.0)], schema)
    stored = spark.createDataFrame([("same", None), ("gone", 1.0), ("changed", None), ("twice", 3.0)], schema)
    differing = incremental.differing_rows(fresh, stored)
    assert sorted(map(tuple, differing.collect()), key=str) == [
        ("changed", 2.0), ("changed", None), ("gone", 1.0), ("new", 1.0), ("twice", 3.0)]
    plan = differing._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Union") == 1 and "Join" not in plan
