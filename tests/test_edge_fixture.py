"""Marts and reports on the hand-worked six-order fixture."""

from __future__ import annotations

import pytest
from compare import diff_rows
from edge import edge_dataset

from orderlens.operators.enrich import item_enrichment
from orderlens.operators.rollups import first_item
from orderlens.plans import marts, reports


@pytest.fixture(scope="module")
def ds(spark):
    return edge_dataset(spark)


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(cols[0]).collect()]


def test_operations_mart(ds):
    got = rows(marts.operations_order_mart(ds), "order_id", "primary_category", "seller_state",
               "primary_payment_type", "delivery_days", "delay_days", "promised_days", "late",
               "low_review", "cross_state", "gmv")
    want = [
        ("o1", "beauty", "SP", "credit_card", 5.5, -4.5, 10.0, False, False, False, 110.0),
        ("o2", "jogos", "MG", "voucher", 10.25, 0.25, 10.0, True, True, True, 60.0),
        ("o3", "unknown", "unknown", None, 20.0, 0.0, 20.0, False, False, True, 8.0),
        ("o4", None, None, "boleto", None, None, 10.0, False, False, True, 0.0),
        ("o5", "beauty", "SP", "boleto", None, None, 10.0, False, True, False, 88.0),
        ("o6", "beauty", "MG", "debit_card", 15.0, -5.0, 20.0, False, False, True, 60.0),
    ]
    assert diff_rows(got, want, ordered=True) == []


def test_review_mart(ds):
    got = rows(marts.review_order_mart(ds), "order_id", "items_count", "unique_products",
               "payment_types", "review_score", "has_review_comment", "is_delayed", "low_review")
    want = [
        ("o1", 1, 1, "credit_card", 5.0, True, 0, 0),
        ("o2", 2, 2, "credit_card|voucher", 2.0, False, 1, 1),
        ("o3", 1, 1, None, 2.5, True, 0, 0),
        ("o4", None, None, "boleto", None, None, None, None),
        ("o5", 2, 1, "boleto", 1.0, False, None, 1),
        ("o6", 1, 1, "debit_card", None, None, 0, None),
    ]
    assert diff_rows(got, want, ordered=True) == []


def test_experience_segments(ds):
    got = rows(marts.experience_order_mart(ds), "order_id", "delivery_experience_segment",
               "payment_types", "low_review_flag")
    want = [("o1", "fast_or_expected", "credit_card", 0), ("o2", "late", "credit_card,voucher", 1),
            ("o3", "slow_on_time", None, 0), ("o4", "fast_or_expected", "boleto", None),
            ("o5", "fast_or_expected", "boleto", 1), ("o6", "fast_or_expected", "debit_card", None)]
    assert diff_rows(got, want, ordered=True) == []


def test_first_item(ds):
    enriched = item_enrichment(ds.items, ds.products, ds.category_names)
    got = rows(first_item(enriched, ds.merchants), "order_id", "product_category_name_english",
               "seller_id", "seller_state")
    want = [("o1", "beauty", "s1", "SP"), ("o2", "beauty", "s1", "SP"),
            ("o3", None, "s9", None), ("o5", "beauty", "s1", "SP"), ("o6", "beauty", "s2", "MG")]
    assert diff_rows(got, want, ordered=True) == []


def test_operations_reports(ds):
    mart = marts.operations_order_mart(ds)
    assert diff_rows(rows(reports.delay_review_impact(mart), "segment", "orders",
                          "low_review_rate", "avg_review_score", "avg_delivery_days"),
                     [("late_delivery", 1, 1.0, 2.0, 10.25),
                      ("on_time_or_early", 3, 1 / 3, 8.5 / 3, 12.75)], ordered=True) == []
    assert diff_rows(rows(reports.route_comparison(mart), "route_type", "orders",
                          "avg_delivery_days", "avg_freight", "delay_rate", "low_review_rate"),
                     [("cross_state", 2, 15.125, 9.0, 0.5, 0.5),
                      ("same_state", 2, 5.5, 9.0, 0.0, 0.5)], ordered=True) == []
    assert diff_rows(rows(reports.category_hotspots(mart, min_orders=1, k=1), "primary_category",
                          "orders", "low_review_rate", "delay_rate", "avg_freight",
                          "avg_delivery_days"),
                     [("beauty", 2, 0.5, 0.0, 9.0, 5.5)], ordered=True) == []
    assert reports.category_hotspots(mart).count() == 0
    assert diff_rows(rows(reports.seller_complexity(mart), "seller_complexity", "orders",
                          "low_review_rate", "delay_rate", "avg_delivery_days"),
                     [("multi_seller", 1, 1.0, 1.0, 10.25),
                      ("single_seller", 3, 1 / 3, 0.0, 12.75)], ordered=True) == []


def test_base_reports(ds):
    base = marts.base_order_mart(ds)
    assert diff_rows(rows(reports.state_delivery_performance(base), "customer_state", "orders",
                          "avg_delivery_days", "delay_rate", "avg_freight"),
                     [("RJ", 2, 17.5, 0.0, 9.0), ("SP", 2, 7.875, 0.5, 10.0)], ordered=True) == []
    assert diff_rows(rows(reports.review_risk_profile(base), "low_review", "orders",
                          "avg_delivery_days", "avg_delay_days", "avg_items_count",
                          "avg_sellers_count", "avg_revenue", "avg_freight", "avg_installments"),
                     [(0, 2, 12.75, -2.25, 1.0, 1.0, 50.0, 9.0, 3.0),
                      (1, 2, 10.25, 0.25, 2.0, 1.5, 65.0, 9.0, 1.5)], ordered=True) == []


def test_executive_summary(ds):
    got = [tuple(r) for r in reports.executive_summary(ds, marts.review_order_mart(ds)).collect()]
    assert diff_rows(got, [(6, 5, 7, 2, 2, 3, 326.0, 69.6, 2.625, 1 / 3, 0.25, 12.6875)]) == []
