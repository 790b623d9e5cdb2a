"""Plan properties and invariants: no Python in the plans, one row per order, results that
do not depend on partitioning or the session time zone."""

from __future__ import annotations

from compare import diff_rows
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.functions.timestamps import parse_timestamp
from orderlens.plans import marts, reports
from orderlens.sources.tables import load_dataset

MART_QUERIES = ["base_order_mart", "experience_order_mart", "operations_order_mart",
                "review_order_mart"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_one_row_per_order(spark, small_dir):
    orders = load_dataset(spark, small_dir).orders.count()
    for name in MART_QUERIES:
        mart = getattr(q, name)(spark, small_dir)
        assert mart.count() == orders
        assert mart.select("order_id").distinct().count() == orders


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    ds = load_dataset(spark, small_dir)
    plan = _plan(reports.payment_summary(ds.payments))
    assert "ReadSchema: struct<payment_type:string,payment_installments:int," \
           "payment_value:double>" in plan or "payment_sequential" not in plan.split("ReadSchema")[1]


def test_results_ignore_partitioning_and_time_zone(spark, small_dir):
    ds = load_dataset(spark, small_dir)
    base = [tuple(r) for r in reports.delay_review_impact(marts.operations_order_mart(ds)).collect()]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        again = [tuple(r) for r in
                 reports.delay_review_impact(marts.operations_order_mart(ds)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert diff_rows(again, base, ordered=True) == []


def test_durations_across_daylight_saving_change(spark):
    # Midnight on 2017-10-15 does not exist in Sao Paulo; wall-clock days must not care.
    from orderlens.functions.columns import days_between

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("SELECT timestamp_ntz'2017-10-14 00:00:00' AS a, "
                       "timestamp_ntz'2017-10-16 00:00:00' AS b")
        assert df.select(days_between("a", "b")).first()[0] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_mart_money_equals_item_money(spark, small_dir):
    ds = load_dataset(spark, small_dir)
    mart = marts.review_order_mart(ds).agg(F.sum("revenue"), F.sum("freight")).first()
    items = ds.items.join(ds.orders.select("order_id"), "order_id", "left_semi").agg(
        F.sum("price"), F.sum("freight_value")).first()
    assert abs(mart[0] - items[0]) < 1e-6 and abs(mart[1] - items[1]) < 1e-6


def test_reports_without_buyer_columns_do_not_read_buyers(spark, small_dir):
    for query in (q.delay_review_impact, q.monthly_trend, q.seller_shipping_limit_breaches):
        plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "customer_city" not in plan and "customer_zip_code_prefix" not in plan
        assert not any(f.endswith("buyers.parquet") for f in query(spark, small_dir).inputFiles())


def test_timestamps_are_trimmed_without_a_pattern(spark):
    """Every lifecycle text is trimmed several times, so this must be cheap."""
    ends = ["", *" \t\n\x0b\f\r", " \r\n"]
    texts = spark.createDataFrame([(f"{a}2017-02-03 04:05:06{b}",) for a in ends for b in ends], "text string")
    parsed = texts.select(parse_timestamp("text").cast("string").alias("parsed"))
    assert {r.parsed for r in parsed.collect()} == {"2017-02-03 04:05:06"}
    assert "regexp_replace" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()
