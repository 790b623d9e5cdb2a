"""Order-level marts: one row per order, children rolled up before joining.

Four marts share the building blocks but differ in names and NULL handling:

- ``base_order_mart``: raw timestamps and rollups that count rows and keep NULL sums.
- ``experience_order_mart``: calendar dates, durations, nullable 0/1 flags, payment types
  joined by a comma, and a delivery-experience segment.
- ``operations_order_mart``: dominant category, seller state and payment type, two-valued
  flags and GMV; the table the operations reports and model read.
- ``review_order_mart``: every order and buyer column, comment presence and nullable flags;
  the table the executive and dashboard reports read.

Plan shape: each child table is shuffled once by ``order_id`` and all its rollups run in that
partitioning; the order table joins the buyers by ``customer_id`` and is then shuffled by
``order_id``, so the rollup joins are sort-merge joins without further exchanges. Rollups
are computed before joining, so an order's sums are never multiplied by another child table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import days_between, exactly, false_if_null
from orderlens.operators.cleaning import parse_order_timestamps
from orderlens.operators.enrich import item_enrichment
from orderlens.operators.rollups import category_facts, item_facts, payment_facts, review_facts
from orderlens.sources.schemas import ORDER_TIMESTAMPS
from orderlens.sources.tables import Dataset

SLOW_AFTER_DAYS = 15
LOW_SCORE = 2

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def delivery_days() -> Column:
    return days_between(PURCHASED, DELIVERED)


def delay_days() -> Column:
    return days_between(ESTIMATED, DELIVERED)


def promised_days() -> Column:
    return days_between(PURCHASED, ESTIMATED)


def is_delayed() -> Column:
    """NULL without a delivery time, else 1 when strictly after the estimate, else 0."""
    return F.when(F.col(DELIVERED).isNotNull(),
                  false_if_null(delay_days() > 0).cast("int"))


#: Columns that a mart built with ``buyers=False`` lacks. The buyer table is as large as the order
#: table, so reports that need none of them skip the join.
BUYER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city",
                 "customer_state", "cross_state")


def order_delivery_timing(orders: DataFrame) -> DataFrame:
    """Per-order durations in fractional days and strict lateness, from timestamps alone.

    ``late`` is true only when delivery is strictly after the estimate; unknown is false.
    """
    parsed = parse_order_timestamps(orders)
    return parsed.select(
        "order_id",
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        promised_days().alias("promised_days"),
        false_if_null(delay_days() > 0).alias("late"),
    )


def _orders_with_buyers(ds: Dataset, buyers: bool, *buyer_cols: str) -> DataFrame:
    """Parsed orders with the named buyer columns; buyer ids are unique, so rows stay one
    per order. Without ``buyers`` the columns are placeholders, and ``_finish`` drops them."""
    orders = parse_order_timestamps(ds.orders)
    if not buyers:
        return orders.withColumns({c: F.lit(None).cast("string") for c in buyer_cols})
    return orders.join(ds.buyers.select("customer_id", *buyer_cols), "customer_id", "left")


def _finish(mart: DataFrame, buyers: bool) -> DataFrame:
    """The mart, less what only the buyer table can tell when that was not joined."""
    return mart if buyers else mart.drop(*BUYER_COLUMNS)


def _join_rollups(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    out = orders
    for rollup in rollups:
        out = out.join(rollup, "order_id", "left")
    return out


def base_order_mart(ds: Dataset, buyers: bool = True) -> DataFrame:
    """Order lifecycle, buyer identity and state, and raw rollups.

    Rollups count every stored child row; sums are NULL when all values are; an order
    without child rows has NULL in that group's columns.
    """
    mart = _join_rollups(
        _orders_with_buyers(ds, buyers, "customer_unique_id", "customer_state"),
        item_facts(ds.items), payment_facts(ds.payments), review_facts(ds.reviews))
    return _finish(mart.select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
        PURCHASED, DELIVERED, ESTIMATED,
        F.col("item_rows").alias("items_count"), "unique_products", "sellers_count",
        "revenue", "freight", "payment_value", "payment_installments", "review_score",
        F.col("review_rows").alias("review_count"),
    ), buyers)


def delivery_segment(slow_after_days: float = SLOW_AFTER_DAYS) -> Column:
    """How a delivery went: ``late``, ``slow_on_time`` or ``fast_or_expected``."""
    return (F.when(delay_days() > 0, "late")
            .when(delivery_days() > slow_after_days, "slow_on_time")
            .otherwise("fast_or_expected"))


def experience_order_mart(ds: Dataset, slow_after_days: float = SLOW_AFTER_DAYS,
                          buyers: bool = True) -> DataFrame:
    """Delivery-experience mart with dates, durations, nullable flags and a segment.

    ``delayed_flag`` is NULL without a delivery time, 1 when late, else 0 (also 0 without an
    estimate). ``low_review_flag`` is NULL without review rows, else 1 when the mean score is
    at most 2, else 0 (0 also when no row has a score). The segment is ``late`` when
    ``delay_days > 0``, else ``slow_on_time`` when ``delivery_days > slow_after_days``, else
    ``fast_or_expected``; orders without a delivery time fall in the last.
    """
    mart = _join_rollups(
        _orders_with_buyers(ds, buyers, "customer_state", "customer_city"),
        item_facts(ds.items), payment_facts(ds.payments, sep=","), review_facts(ds.reviews))
    return _finish(mart.select(
        "order_id", "customer_id", "customer_state", "customer_city", "order_status",
        F.to_date(PURCHASED).alias("purchase_date"),
        F.to_date(DELIVERED).alias("delivered_date"),
        F.to_date(ESTIMATED).alias("estimated_delivery_date"),
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        is_delayed().alias("delayed_flag"),
        F.col("item_rows").alias("items_count"),
        F.col("unique_products").alias("products_count"),
        "sellers_count",
        F.col("revenue").alias("product_value"),
        F.col("freight").alias("freight_value"),
        "payment_value",
        F.col("payment_rows").alias("payment_installments_count"),
        F.col("payment_installments").alias("max_installments"),
        "payment_types",
        "review_score",
        "low_review_flag",
        delivery_segment(slow_after_days).alias("delivery_experience_segment"),
    ), buyers)


def operations_order_mart(ds: Dataset, low_score: float = LOW_SCORE,
                          buyers: bool = True) -> DataFrame:
    """Operations mart with dominant values, durations, two-valued flags and GMV.

    Item and payment sums are 0 when all values are NULL; orders without child rows get
    NULL there. ``late``: delivered strictly after the estimate, false when unknown.
    ``low_review``: mean score at most ``low_score``, false when unknown. ``cross_state``:
    buyer and modal seller states differ, true when either is NULL. ``gmv``: price plus
    freight, NULL as 0. ``delivered``: status exactly ``delivered``.
    """
    items = ds.items.join(ds.merchants.select("seller_id", "seller_state"), "seller_id", "left")
    categories = item_enrichment(ds.items, ds.products, ds.category_names)
    mart = _join_rollups(
        _orders_with_buyers(ds, buyers, "customer_state"),
        item_facts(items), category_facts(categories),
        payment_facts(ds.payments), review_facts(ds.reviews))
    has_items = F.col("items_count").isNotNull()
    has_payments = F.col("payment_rows").isNotNull()
    return _finish(mart.select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
        "customer_state",
        F.when(has_items, F.coalesce("revenue", F.lit(0.0))).alias("price"),
        F.when(has_items, F.coalesce("freight", F.lit(0.0))).alias("freight"),
        "items_count", "sellers_count",
        "primary_category", "seller_state",
        F.when(has_payments, F.coalesce("payment_value", F.lit(0.0))).alias("payment_value"),
        F.col("payment_installments").alias("installments"),
        "primary_payment_type", "review_score", "review_count",
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        promised_days().alias("promised_days"),
        false_if_null(delay_days() > 0).alias("late"),
        false_if_null(F.col("review_score") <= low_score).alias("low_review"),
        F.coalesce(F.col("customer_state") != F.col("seller_state"), F.lit(True))
        .alias("cross_state"),
        (F.coalesce("revenue", F.lit(0.0)) + F.coalesce("freight", F.lit(0.0))).alias("gmv"),
        exactly("order_status", "delivered").alias("delivered"),
    ), buyers)


def review_order_mart(ds: Dataset, low_score: float = LOW_SCORE,
                      buyers: bool = True) -> DataFrame:
    """Every order and buyer column with rollups, comment presence and nullable flags.

    Item and payment sums are 0 when all values are NULL; orders without child rows get
    NULL there. ``is_delayed``: NULL without a delivery time, else 1 when late, else 0.
    ``low_review``: NULL without a score, else 1 when at most ``low_score``, else 0.
    """
    mart = _join_rollups(
        _orders_with_buyers(ds, buyers, "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state"),
        item_facts(ds.items), payment_facts(ds.payments, sep="|"), review_facts(ds.reviews))
    has_items = F.col("items_count").isNotNull()
    return _finish(mart.select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
        "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
        "items_count", "unique_products", "sellers_count",
        F.when(has_items, F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
        F.when(has_items, F.coalesce("freight", F.lit(0.0))).alias("freight"),
        F.when(F.col("payment_rows").isNotNull(), F.coalesce("payment_value", F.lit(0.0)))
        .alias("payment_value"),
        "payment_installments", "payment_types",
        "review_score", "review_count", "has_review_comment",
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        is_delayed().alias("is_delayed"),
        F.when(F.col("review_score").isNotNull(),
               (F.col("review_score") <= low_score).cast("int")).alias("low_review"),
    ), buyers)
