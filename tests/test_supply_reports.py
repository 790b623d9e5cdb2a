"""Seller-state delivery, survey answer lag and category freight by route, worked by hand."""

from __future__ import annotations

import pytest
from compare import diff_rows
from edge import _rows, edge_dataset, edge_frames

from orderlens.plans import marts, reports
from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import Dataset


@pytest.fixture(scope="module")
def ds(spark):
    return edge_dataset(spark)


def test_seller_state_delivery_performance(ds):
    # o2 ships from SP and MG and counts in both; o3's unknown seller is the NULL state; o5
    # has no delivery time and o4 is not delivered.
    got = [tuple(r) for r in reports.seller_state_delivery_performance(
        ds, marts.operations_order_mart(ds)).collect()]
    want = [("MG", 2, 2, 12.625, 0.5, 7.5, 1, 1.0),
            ("SP", 2, 2, 7.875, 0.5, 7.5, 2, 0.5),
            (None, 1, 1, 20.0, 0.0, 8.0, 1, 0.0)]
    assert diff_rows(got, want, ordered=True) == []


def test_review_answer_lag(spark):
    # Made-up review rows: an exact copy, padded and malformed times, and a missing score.
    def r(rid, oid, score, created, answered):
        return dict(review_id=rid, order_id=oid, review_score=score,
                    review_creation_date=created, review_answer_timestamp=answered)

    rows = [r("ra", "o1", 5, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
            r("ra", "o1", 5, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
            r("rb", "o2", 5, " 2018-01-01 00:00:00\n", "2018-01-04 12:00:00"),
            r("rc", "o3", 5, "2018-01-01 00:00:00", "not a time"),
            r("rd", "o4", 1, "2018-01-01 00:00:00", "2018-01-01 06:00:00"),
            r("re", "o5", None, "2018-01-01 00:00:00", None)]
    reviews = spark.createDataFrame(_rows("order_reviews", rows), TABLES["order_reviews"])
    got = [tuple(x) for x in reports.review_answer_lag(reviews).collect()]
    want = [(1, 1, 1, 0.25, 0.25, 1.0),
            (5, 3, 2, 2.25, 3.5, 0.5),
            (None, 1, 0, None, None, None)]
    assert diff_rows(got, want, ordered=True) == []


def test_category_route_freight(ds):
    # Only p1 has an English name. o2's MG item goes to an SP buyer and o6's MG item to an RJ
    # buyer (cross-state); o1 and o5 ship within SP. o6 has no review.
    got = [tuple(r) for r in reports.category_route_freight(
        ds, marts.review_order_mart(ds)).collect()]
    want = [("beauty", "cross_state", 2, 2, 80.0, 15.0, 0.1875, 2.0, 1.0),
            ("beauty", "same_state", 2, 3, 180.0, 18.0, 0.1, 3.0, 0.5)]
    assert diff_rows(got, want, ordered=True) == []


def test_purchase_weekday_hour(ds):
    # Every fixture order is bought on Monday 2018-01-01 at midnight.
    got = [tuple(r) for r in reports.purchase_weekday_hour(marts.review_order_mart(ds)).collect()]
    assert diff_rows(got, [(1, "Monday", 0, 6, 348.0, 2.625, 0.25, 12.6875)]) == []


def test_seller_repeat_buyers(ds):
    # u1 buys from s1 in o1, o2 and o5; s2 sells to u1 (o2) and u2 (o6, unreviewed); s9 is
    # not a known seller.
    got = [tuple(r) for r in reports.seller_repeat_buyers(
        ds, marts.review_order_mart(ds)).collect()]
    want = [("s1", "SP", 3, 1, 1, 1.0, 2 / 3),
            ("s2", "MG", 2, 2, 0, 0.0, 1.0),
            ("s9", None, 1, 1, 0, 0.0, 0.0)]
    assert diff_rows(got, want, ordered=True) == []


def test_freight_weight_profile(spark):
    # p1 weighs exactly 500 g (the lower bound of its band), p2 499 g and p3 has no weight;
    # o3's only item is free, so its freight share has no price to divide by.
    frames = edge_frames(spark)
    products = [dict(product_id="p1", product_category_name="beleza", product_weight_g=500),
                dict(product_id="p2", product_category_name="jogos", product_weight_g=499),
                dict(product_id="p3", product_category_name=None, product_weight_g=None)]
    frames["products"] = spark.createDataFrame(_rows("products", products), TABLES["products"])
    ds = Dataset(frames=frames)
    got = [tuple(r) for r in reports.freight_weight_profile(
        ds, marts.review_order_mart(ds)).collect()]
    want = [("under_500g", "same_state", 1, 499.0, 5.0, 0.25, 10.25),
            ("500g_to_2kg", "cross_state", 2, 500.0, 7.5, 0.1875, 12.625),
            ("500g_to_2kg", "same_state", 3, 500.0, 6.0, 0.1, 5.5),
            ("unknown", "cross_state", 1, None, 8.0, None, 20.0)]
    assert diff_rows(got, want, ordered=True) == []


def test_delivery_estimate_accuracy(ds):
    # o3 arrives exactly on its estimate (not late); o1 arrives 4.5 days and o6 5 days early;
    # o5 has no delivery time.
    ops = marts.operations_order_mart(ds)
    got = [tuple(r) for r in reports.delivery_estimate_accuracy(ops).collect()]
    assert diff_rows(got, [("RJ", 2, 20.0, 17.5, 2.5, 0.0, 0.0),
                           ("SP", 2, 10.0, 7.875, 2.125, 0.5, 0.0)], ordered=True) == []
    got = [tuple(r) for r in reports.delivery_estimate_accuracy(ops, early_days=4.5).collect()]
    assert [r[-1] for r in got] == [0.5, 0.5]


def _staged_dataset(spark) -> Dataset:
    """The fixture with approval and carrier hand-off times for o1, o2 and o6; every item's
    shipping limit is 2018-01-02 00:00:00."""
    from pyspark.sql import functions as F

    def by_order(values: dict):
        expr = F.lit(None).cast("string")
        for order_id, text in values.items():
            expr = F.when(F.col("order_id") == order_id, text).otherwise(expr)
        return expr

    frames = edge_frames(spark)
    frames["shop_orders"] = frames["shop_orders"].withColumn(
        "order_approved_at", by_order({"o1": "2018-01-01 12:00:00", "o2": "2018-01-02 00:00:00",
                                       "o6": "2018-01-01 06:00:00"})).withColumn(
        "order_delivered_carrier_date", by_order({"o1": "2018-01-03 00:00:00",
                                                  "o2": "2018-01-01 18:00:00"}))
    return Dataset(frames=frames)


def test_fulfilment_stage_times(spark):
    # o2 is handed to the carrier six hours before its approval time, a negative stage kept as
    # stored; o6 has no hand-off time and drops out, like every order without stage times.
    ds = _staged_dataset(spark)
    got = [tuple(r) for r in reports.fulfilment_stage_times(
        marts.operations_order_mart(ds)).collect()]
    assert diff_rows(got, [("MG", 1, 1.0, -0.25, 9.5, 10.25, 1.0),
                           ("SP", 1, 0.5, 1.5, 3.5, 5.5, 0.0)], ordered=True) == []


def test_seller_shipping_limit_breaches(spark):
    # o1 reaches the carrier a day after its item's limit; o2's two items (s1, s2) reach it
    # before theirs. Orders without a hand-off time drop out.
    ds = _staged_dataset(spark)
    got = [tuple(r) for r in reports.seller_shipping_limit_breaches(
        ds, marts.operations_order_mart(ds)).collect()]
    assert diff_rows(got, [("s1", 2, 1, 0.5, 24.0), ("s2", 1, 0, 0.0, None)],
                     ordered=True) == []


def test_buyer_cohort_retention(spark):
    # u1 buys in January under two buyer ids and again in April; u2 first buys in March. c9 is
    # no known buyer and o7 has no purchase time. Nobody buys in February.
    frames = edge_frames(spark)
    times = {"o1": "2018-01-31 23:59:59", "o2": "2018-01-02 00:00:00", "o5": "2018-04-01 00:00:00",
             "o3": "2018-03-01 00:00:00", "o6": "2018-03-09 00:00:00", "o4": "2017-01-01 00:00:00"}
    rows = [dict(r.asDict(), order_purchase_timestamp=times[r.order_id])
            for r in frames["shop_orders"].collect()]
    rows.append(dict(rows[0], order_id="o7", order_purchase_timestamp="NA"))
    frames["shop_orders"] = spark.createDataFrame(_rows("shop_orders", rows), TABLES["shop_orders"])
    got = [tuple(r) for r in reports.buyer_cohort_retention(Dataset(frames=frames)).collect()]
    want = [("2018-01", "2018-01", 1, 1, 1.0), ("2018-01", "2018-02", 1, 0, 0.0),
            ("2018-01", "2018-03", 1, 0, 0.0), ("2018-01", "2018-04", 1, 1, 1.0),
            ("2018-03", "2018-03", 1, 1, 1.0), ("2018-03", "2018-04", 1, 0, 0.0)]
    assert diff_rows(got, want) == []


def test_city_delivery_outliers(spark):
    # o1 goes to Santos in 5.5 days, o2 late to Campinas in 10.25; o3 and o6 go to Niteroi in 20
    # and 15 days. The spelling of city and state varies.
    frames = edge_frames(spark)
    buyers = [dict(r.asDict(), customer_state=f" {r.customer_state.lower()}\n",
                   customer_city=r.customer_city.title()) for r in frames["buyers"].collect()]
    frames["buyers"] = spark.createDataFrame(_rows("buyers", buyers), TABLES["buyers"])
    ds = Dataset(frames=frames)
    got = [tuple(r) for r in reports.city_delivery_outliers(ds, min_orders=1).collect()]
    want = [("SP", "campinas", 1, 10.25, 1.0, 7.875, 0.5), ("RJ", "niteroi", 2, 17.5, 0.0, 17.5, 0.0),
            ("SP", "santos", 1, 5.5, 0.0, 7.875, 0.5)]
    assert diff_rows(got, want, ordered=True) == []
    assert [r.customer_city for r in reports.city_delivery_outliers(ds, 2).collect()] == ["niteroi"]
