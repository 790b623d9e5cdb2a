"""Named queries over a folder of raw tables.

Each function takes a session and the folder holding the eight raw Parquet tables
(``shop_orders``, ``order_items``, ``order_payments``, ``order_reviews``, ``buyers``,
``merchants``, ``products``, ``category_names``) and returns a lazy DataFrame over the whole
tables. The functions only load and wire; the work lives in ``operators`` and ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, enrich, rollups, sketches
from orderlens.plans import (
    backlog, confidence, jobs, late_risk, marts, named_reports, promises, reports)
from orderlens.sources.tables import load_dataset, raw_dataset_load as _raw_load, read_table


def _ds(spark: SparkSession, data_dir: str):
    return load_dataset(spark, data_dir)


# Loading, typing and cleaning.

def raw_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_load(spark, data_dir)


def parse_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_order_timestamps(read_table(spark, data_dir, "shop_orders"))


def quarantine_malformed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_malformed_timestamps(read_table(spark, data_dir, "shop_orders"))


def dataset_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dataset_quality_checks(_ds(spark, data_dir))


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_payments(read_table(spark, data_dir, "order_payments"))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_reviews(read_table(spark, data_dir, "order_reviews"))


# Enrichment and per-order rollups.

def translate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return enrich.translate_products(ds.products, ds.category_names)


def item_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return enrich.item_enrichment(ds.items, ds.products, ds.category_names, ds.merchants)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.item_rollup(read_table(spark, data_dir, "order_items"))


def order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_rollup(read_table(spark, data_dir, "order_payments"))


def order_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.review_rollup(read_table(spark, data_dir, "order_reviews"))


def order_primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return rollups.primary_category(
        enrich.item_enrichment(ds.items, ds.products, ds.category_names))


def order_primary_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.primary_payment_type(read_table(spark, data_dir, "order_payments"))


def order_modal_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    items = ds.items.join(ds.merchants.select("seller_id", "seller_state"), "seller_id", "left")
    return rollups.modal_seller_state(items)


def order_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_types(read_table(spark, data_dir, "order_payments"), sep="|")


def order_comment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.comment_flag(read_table(spark, data_dir, "order_reviews"))


def order_first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return rollups.first_item(
        enrich.item_enrichment(ds.items, ds.products, ds.category_names), ds.merchants)


def order_delivery_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_delivery_timing(read_table(spark, data_dir, "shop_orders"))


# Marts.

def base_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.base_order_mart(_ds(spark, data_dir))


def experience_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.experience_order_mart(_ds(spark, data_dir))


def operations_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.operations_order_mart(_ds(spark, data_dir))


def review_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.review_order_mart(_ds(spark, data_dir))


# Reports over the operations mart.

def delay_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_review_impact(marts.operations_order_mart(_ds(spark, data_dir), buyers=False))


def route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_comparison(marts.operations_order_mart(_ds(spark, data_dir)))


def category_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_hotspots(marts.operations_order_mart(_ds(spark, data_dir), buyers=False))


def seller_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seller_complexity(marts.operations_order_mart(_ds(spark, data_dir), buyers=False))


def state_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_route_matrix(marts.operations_order_mart(_ds(spark, data_dir)))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.seller_scorecard(ds, marts.operations_order_mart(ds, buyers=False))


def seller_state_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.seller_state_delivery_performance(ds, marts.operations_order_mart(ds, buyers=False))


def delivery_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_estimate_accuracy(marts.operations_order_mart(_ds(spark, data_dir)))


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fulfilment_stage_times(marts.operations_order_mart(_ds(spark, data_dir), buyers=False))


def seller_shipping_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.seller_shipping_limit_breaches(ds, marts.operations_order_mart(ds, buyers=False))


# Reports over the base and experience marts.

def state_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_delivery_performance(marts.base_order_mart(_ds(spark, data_dir)))


def review_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_risk_profile(marts.base_order_mart(_ds(spark, data_dir), buyers=False))


def delivery_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_segment_summary(marts.experience_order_mart(_ds(spark, data_dir), buyers=False))


# Reports over the review mart and the raw tables.

def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.executive_summary(ds, marts.review_order_mart(ds, buyers=False))


def executive_summary_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.executive_summary_extended(ds, marts.review_order_mart(ds, buyers=False))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(marts.review_order_mart(_ds(spark, data_dir), buyers=False))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_summary(read_table(spark, data_dir, "order_payments"))


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.installment_profile(read_table(spark, data_dir, "order_payments"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.top_categories(ds, marts.review_order_mart(ds, buyers=False))


def item_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.item_route_summary(ds, marts.review_order_mart(ds))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.category_monthly_trend(ds, marts.review_order_mart(ds, buyers=False))


def buyer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_order_history(marts.review_order_mart(_ds(spark, data_dir)))


def category_route_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.category_route_freight(ds, marts.review_order_mart(ds))


def review_answer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_answer_lag(read_table(spark, data_dir, "order_reviews"))


def purchase_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchase_weekday_hour(marts.review_order_mart(_ds(spark, data_dir), buyers=False))


def seller_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.seller_repeat_buyers(ds, marts.review_order_mart(ds))


def freight_weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return reports.freight_weight_profile(ds, marts.review_order_mart(ds))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_cohort_retention(_ds(spark, data_dir))


def city_delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_delivery_outliers(_ds(spark, data_dir))


# Sketches.

def approx_monthly_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return sketches.monthly_unique_buyers(ds.orders, ds.buyers)


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return sketches.delivery_days_quantiles(ds.orders, ds.buyers)


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_sellers(read_table(spark, data_dir, "order_items"))


# Learned jobs.


# End-to-end jobs; outputs go to a folder beside the session's checkpoints.

def analytics_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.analytics_build_run(spark, data_dir)


def experience_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.experience_model_run(spark, data_dir)


def sql_views_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sql_views_run(spark, data_dir)


def dashboard_exports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dashboard_exports_run(spark, data_dir)


def mart_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.mart_partitioned_export(spark, data_dir)


def named_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_reports.named_reports_export(spark, data_dir)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_reconciliation(read_table(spark, data_dir, "order_items"),
                                          read_table(spark, data_dir, "order_payments"))


def low_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_review_terms(read_table(spark, data_dir, "order_reviews"))


def route_promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return promises.route_promise_backtest(_ds(spark, data_dir))


def late_delivery_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_risk.late_delivery_risk_run(spark, data_dir)


def hypothesis_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return confidence.hypothesis_confidence(marts.operations_order_mart(_ds(spark, data_dir)))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog.order_backlog_daily(read_table(spark, data_dir, "shop_orders"))
