"""Loading by name, missing inputs, CSV round trips and the writers' replace semantics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.functions.timestamps import is_malformed, parse_timestamp
from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import MissingInputError, bind_columns, load_dataset, read_table


def test_raw_load_counts_every_row(spark, small_dir):
    import pyarrow.parquet as pq

    got = {r["table_name"]: r["rows"] for r in q.raw_dataset_load(spark, small_dir).collect()}
    assert len(got) == 8
    for name, rows in got.items():
        assert rows == pq.ParquetFile(f"{small_dir}/{name}.parquet").metadata.num_rows


def test_missing_table_names_it(spark, small_dir, tmp_path):
    for name in TABLES:
        if name != "order_reviews":
            os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    with pytest.raises(MissingInputError, match="order_reviews"):
        read_table(spark, str(tmp_path), "order_reviews")
    with pytest.raises(MissingInputError, match="order_reviews"):
        load_dataset(spark, str(tmp_path)).validate()
    with pytest.raises(MissingInputError, match="order_reviews"):
        q.raw_dataset_load(spark, str(tmp_path))


def test_columns_bind_by_name(spark):
    shuffled = spark.createDataFrame(
        [("x", "NA", "m1", "2", 3.5)],
        "extra string, product_category_name string, product_id string, "
        "product_photos_qty string, product_weight_g double")
    with pytest.raises(MissingInputError, match="products lacks column"):
        bind_columns(shuffled, "products")
    full = shuffled.withColumns({c: F.lit(None).cast("int") for c in (
        "product_name_length", "product_description_length", "product_length_cm",
        "product_height_cm", "product_width_cm")})
    row = bind_columns(full, "products").first()
    assert row["product_id"] == "m1" and row["product_photos_qty"] == 2
    assert row["product_weight_g"] == 3


def test_timestamp_parsing_rules(spark):
    # Made-up lifecycle texts covering each rule.
    texts = [" 2018-01-01 06:00:00 ", "2018-02-30 00:00:00", "0000-00-00 00:00:00",
             "17/03/2018 14:05", "NA", "", "   ", None, "2017-13-01 00:00:00",
             "2018-01-01T06:00:00", "\t2018-03-01 10:11:12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["p"], r["bad"]) for r in df.select(
        parse_timestamp("t").cast("string").alias("p"), is_malformed("t").alias("bad")).collect()]
    assert got == [("2018-01-01 06:00:00", False), (None, True), (None, True), (None, True),
                   (None, False), (None, False), (None, False), (None, False), (None, True),
                   (None, True), ("2018-03-01 10:11:12", False)]
