"""Reports over the order marts.

Each report is a filter, a grouping and built-in aggregates, so Spark combines partial
aggregates before the one shuffle on the grouping key; grouped outputs are small (segments,
states, categories, months). Where a report counts distinct orders per seller or category,
rows are first reduced to one per (key, order), which spreads a hot seller or category over
many tasks, and the per-key step then combines partial sums map-side.

One-row summaries are built from one-row aggregates of each table, merged by a union and a
global aggregate rather than a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    cents, exactly, mean_of, money_sum, seconds_between, share,
)
from orderlens.functions.timestamps import parse_timestamp, purchase_month, trimmed
from orderlens.operators.cleaning import dedupe_reviews, parse_order_timestamps
from orderlens.operators.enrich import item_enrichment
from orderlens.operators.rollups import by_order
from orderlens.plans.marts import DELIVERED, ESTIMATED, LOW_SCORE, PURCHASED, days_between
from orderlens.sources.tables import Dataset

MIN_SUPPORT = 100
TOP_K = 20


def reviewed_deliveries(ops_mart: DataFrame) -> DataFrame:
    """Operations-mart rows that are delivered and have a review score."""
    return ops_mart.where(F.col("delivered") & F.col("review_score").isNotNull())


def late_segment() -> Column:
    return F.when(F.col("late"), "late_delivery").otherwise("on_time_or_early")


def route_segment() -> Column:
    return F.when(F.col("cross_state"), "cross_state").otherwise("same_state")


def sellers_segment() -> Column:
    return F.when(F.col("sellers_count") > 1, "multi_seller").otherwise("single_seller")


def delay_review_impact(ops_mart: DataFrame) -> DataFrame:
    """Late against on-time reviewed deliveries: low-review rate, score and delivery time.

    Orders marked delivered without a delivery time count as on time. Highest rate first.
    """
    return (reviewed_deliveries(ops_mart).groupBy(late_segment().alias("segment")).agg(
        F.count(F.lit(1)).alias("orders"),
        share("low_review").alias("low_review_rate"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ).orderBy(F.desc("low_review_rate"), "segment"))


def route_comparison(ops_mart: DataFrame) -> DataFrame:
    """Cross-state against same-state reviewed deliveries (by the modal seller state)."""
    return reviewed_deliveries(ops_mart).groupBy(route_segment().alias("route_type")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("freight").alias("avg_freight"),
        share("late").alias("delay_rate"),
        share("low_review").alias("low_review_rate"),
    )


def category_hotspots(ops_mart: DataFrame, min_orders: int = MIN_SUPPORT,
                      k: int = TOP_K) -> DataFrame:
    """The ``k`` categories with most low-reviewed deliveries among those with at least
    ``min_orders`` reviewed deliveries.

    Ranked on the whole count of low-review rows (rate times orders), then by category
    ascending with NULL last; a NULL category is a group of its own.
    """
    grouped = reviewed_deliveries(ops_mart).groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("orders"),
        share("low_review").alias("low_review_rate"),
        share("late").alias("delay_rate"),
        F.avg("freight").alias("avg_freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("low_review")).alias("low_reviews"),
    )
    return (grouped.where(F.col("orders") >= min_orders)
            .orderBy(F.desc("low_reviews"), F.asc_nulls_last("primary_category"))
            .limit(k).drop("low_reviews"))


def seller_complexity(ops_mart: DataFrame) -> DataFrame:
    """Multi-seller against single-seller reviewed deliveries (NULL counts as single)."""
    return reviewed_deliveries(ops_mart).groupBy(sellers_segment().alias("seller_complexity")).agg(
        F.count(F.lit(1)).alias("orders"),
        share("low_review").alias("low_review_rate"),
        share("late").alias("delay_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def state_delivery_performance(base_mart: DataFrame) -> DataFrame:
    """Per customer state over delivered orders with a delivery time, reviewed or not.

    Late means strictly after the estimate; no estimate counts as not late. Most orders
    first.
    """
    rows = base_mart.where(exactly("order_status", "delivered") & F.col(DELIVERED).isNotNull())
    return (rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between(PURCHASED, DELIVERED)).alias("avg_delivery_days"),
        share(F.col(DELIVERED) > F.col(ESTIMATED)).alias("delay_rate"),
        F.avg("freight").alias("avg_freight"),
    ).orderBy(F.desc("orders"), F.asc_nulls_last("customer_state")))


def review_risk_profile(base_mart: DataFrame, low_score: float = LOW_SCORE) -> DataFrame:
    """Mean order features of low-reviewed (1) against other (0) reviewed deliveries."""
    rows = base_mart.where(exactly("order_status", "delivered")
                           & F.col("review_score").isNotNull())
    return rows.groupBy((F.col("review_score") <= low_score).cast("int").alias("low_review")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between(PURCHASED, DELIVERED)).alias("avg_delivery_days"),
        F.avg(days_between(ESTIMATED, DELIVERED)).alias("avg_delay_days"),
        mean_of("items_count").alias("avg_items_count"),
        mean_of("sellers_count").alias("avg_sellers_count"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("freight").alias("avg_freight"),
        mean_of("payment_installments").alias("avg_installments"),
    ).orderBy("low_review")


def _one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def _headline_parts(ds: Dataset, review_mart: DataFrame,
                    low_score: float = LOW_SCORE) -> list[DataFrame]:
    delivered = exactly("order_status", "delivered")
    return [
        ds.orders.agg(F.count(F.lit(1)).alias("orders"),
                      F.count_if(delivered).alias("delivered_orders")),
        ds.items.agg(F.count(F.lit(1)).alias("items"),
                     money_sum("price").alias("item_revenue"),
                     money_sum("freight_value").alias("freight_revenue"),
                     F.sum(cents("price")).alias("_price_cents"),
                     F.sum(cents("freight_value")).alias("_freight_cents")),
        ds.buyers.agg(F.count_distinct("customer_unique_id").alias("unique_customers"),
                      F.count_distinct("customer_state").alias("customer_states")),
        ds.merchants.agg(F.count_distinct("seller_id").alias("sellers"),
                         F.count_distinct("seller_state").alias("seller_states")),
        ds.products.agg(F.count_distinct("product_id").alias("products")),
        review_mart.agg(
            F.avg("payment_value").alias("avg_order_value"),
            F.avg("review_score").alias("avg_review_score"),
            share(F.col("review_score") <= low_score).alias("low_review_rate"),
            F.avg(F.when(delivered, F.col("is_delayed").cast("double"))).alias("delay_rate"),
            F.avg(F.when(delivered, F.col("delivery_days"))).alias("avg_delivery_days"),
        ),
    ]


def _gmv() -> Column:
    return ((F.coalesce("_price_cents", F.lit(0)) + F.coalesce("_freight_cents", F.lit(0)))
            / 100.0)


def executive_summary(ds: Dataset, review_mart: DataFrame) -> DataFrame:
    """One row of headline figures.

    Volumes and distinct counts come from the raw tables (buyers, sellers and products
    whether they ordered or not); GMV is all prices plus all freight in any status. From the
    review mart: mean payment of orders having one, mean of per-order scores, the share of
    all orders scored at most 2, and delay rate and delivery time over delivered orders.
    """
    row = _one_row(*_headline_parts(ds, review_mart))
    return row.select(
        "orders", "delivered_orders", "items", "unique_customers", "sellers", "products",
        _gmv().alias("total_gmv"), "avg_order_value", "avg_review_score",
        "low_review_rate", "delay_rate", "avg_delivery_days")


def executive_summary_extended(ds: Dataset, review_mart: DataFrame) -> DataFrame:
    """The executive summary plus state counts, the revenue split, percentage rates and the
    exact median delivery time of delivered orders."""
    from orderlens.operators.sketches import exact_median_seconds

    delivered = review_mart.where(exactly("order_status", "delivered"))
    seconds = seconds_between(PURCHASED, DELIVERED)
    median = exact_median_seconds(delivered.select(seconds.alias("v")), "v").select(
        (F.col("median") / 86400.0).alias("median_delivery_days"))
    row = _one_row(*_headline_parts(ds, review_mart), median)
    return row.select(
        "orders", "delivered_orders", "items",
        F.col("unique_customers").alias("customers"), "sellers", "products",
        "customer_states", "seller_states",
        _gmv().alias("total_gmv"),
        F.coalesce("item_revenue", F.lit(0.0)).alias("item_revenue"),
        F.coalesce("freight_revenue", F.lit(0.0)).alias("freight_revenue"),
        "avg_order_value",
        F.col("avg_review_score").alias("avg_review"),
        (F.col("low_review_rate") * 100).alias("low_review_rate_pct"),
        (F.col("delay_rate") * 100).alias("delay_rate_pct"),
        "avg_delivery_days", "median_delivery_days")


def monthly_trend(review_mart: DataFrame, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Per purchase month (``YYYY-MM``, inclusive range): orders, paid revenue, mean review,
    delay rate and delivery time, in every status. Orders without a parsable purchase time
    are left out. Ascending by month."""
    rows = review_mart.withColumn("purchase_month", purchase_month(PURCHASED)).where(
        F.col("purchase_month").isNotNull())
    if start:
        rows = rows.where(F.col("purchase_month") >= start)
    if end:
        rows = rows.where(F.col("purchase_month") <= end)
    return rows.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("revenue"),
        F.avg("review_score").alias("avg_review"),
        mean_of("is_delayed").alias("delay_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ).orderBy("purchase_month")


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per payment type as stored: payment rows, total value and mean installments."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("payment_value").alias("value"),
        mean_of("payment_installments").alias("avg_installments"),
    ).orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("payment_type"))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Per (payment type, installment count): payment rows, distinct orders and value."""
    per_order = payments.groupBy("payment_type", "payment_installments", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("payment_value")).alias("c"))
    return per_order.groupBy("payment_type", "payment_installments").agg(
        F.sum("n").alias("transactions"),
        F.count(F.lit(1)).alias("orders"),
        (F.sum("c") / 100.0).alias("value"),
    ).withColumn("avg_value", F.col("value") / F.col("transactions"))


def _english_items(ds: Dataset) -> DataFrame:
    return item_enrichment(ds.items, ds.products, ds.category_names).where(
        F.col("product_category_name_english").isNotNull())


def top_categories(ds: Dataset, review_mart: DataFrame, k: int = 10,
                   low_score: float = LOW_SCORE) -> DataFrame:
    """The ``k`` English categories with most item revenue (ties by name).

    Over item rows with an English category, each with its order's review-mart row: distinct
    orders, item rows, price and freight sums, mean score over items, the share of items
    whose order scored at most 2, and the mean delay flag over items.
    """
    orders = review_mart.select("order_id", "review_score", "is_delayed")
    rows = _english_items(ds).join(orders, "order_id", "left")
    per_order = rows.groupBy("product_category_name_english", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("price")).alias("price_c"),
        F.sum(cents("freight_value")).alias("freight_c"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if(F.col("review_score") <= low_score).alias("low_n"),
        F.sum("is_delayed").alias("delayed_sum"),
        F.count("is_delayed").alias("delayed_n"),
    )
    grouped = per_order.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("items"),
        (F.sum("price_c") / 100.0).alias("revenue"),
        (F.sum("freight_c") / 100.0).alias("freight"),
        (F.sum("score_sum") / F.sum("score_n")).alias("avg_review"),
        (F.sum("low_n") / F.sum("n")).alias("low_review_rate"),
        (F.sum("delayed_sum") / F.sum("delayed_n")).alias("delay_rate"),
    )
    return grouped.orderBy(F.desc_nulls_last("revenue"), "product_category_name_english").limit(k)


def item_route_summary(ds: Dataset, review_mart: DataFrame) -> DataFrame:
    """Same-state against cross-state shipping over every item row.

    ``same_state`` compares the order's buyer state with the item's seller state, false when
    either is NULL; delivery time and delay flag are the order's, averaged over items.
    """
    orders = review_mart.select("order_id", "customer_state", "delivery_days", "is_delayed")
    rows = (ds.items.join(ds.merchants.select("seller_id", "seller_state"), "seller_id", "left")
            .join(orders, "order_id", "left"))
    same = F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False))
    return rows.groupBy(same.alias("same_state")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        mean_of("is_delayed").alias("delay_rate"),
        F.avg("freight_value").alias("avg_freight"),
        money_sum("price").alias("revenue"),
    ).withColumn("delay_rate_pct", F.col("delay_rate") * 100)


def seller_scorecard(ds: Dataset, ops_mart: DataFrame,
                     min_orders: int = MIN_SUPPORT) -> DataFrame:
    """Per seller with at least ``min_orders`` distinct orders: items, revenue, and the delay
    and low-review rates of the orders it shipped.

    Rows are first reduced to one per (seller, order), which spreads the hot seller over
    many tasks; the per-seller step then combines partial sums before its shuffle.
    """
    orders = ops_mart.select("order_id", "delivered", "late", "low_review", "review_score")
    per_order = ds.items.join(orders, "order_id", "left").groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("price")).alias("price_c"),
        F.max(F.coalesce("delivered", F.lit(False)).cast("int")).alias("d"),
        F.max((F.coalesce("delivered", F.lit(False)) & F.coalesce("late", F.lit(False)))
              .cast("int")).alias("dl"),
        F.max((F.coalesce("delivered", F.lit(False)) & F.col("review_score").isNotNull())
              .cast("int")).alias("dr"),
        F.max((F.coalesce("delivered", F.lit(False)) & F.col("review_score").isNotNull()
               & F.coalesce("low_review", F.lit(False))).cast("int")).alias("drl"),
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("items"),
        (F.sum("price_c") / 100.0).alias("revenue"),
        F.try_divide(F.sum("dl").cast("double"), F.sum("d")).alias("delay_rate"),
        F.try_divide(F.sum("drl").cast("double"), F.sum("dr")).alias("low_review_rate"),
    ).where(F.col("orders") >= min_orders)
    return per_seller.join(ds.merchants.select("seller_id", "seller_state"), "seller_id",
                           "left").select(
        "seller_id", "seller_state", "orders", "items", "revenue", "delay_rate",
        "low_review_rate")


def state_route_matrix(ops_mart: DataFrame) -> DataFrame:
    """Per (buyer state, modal seller state) over delivered orders."""
    return ops_mart.where(F.col("delivered")).groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("freight").alias("avg_freight"),
        share("late").alias("delay_rate"),
        F.avg(F.when(F.col("review_score").isNotNull(), F.col("low_review").cast("double")))
        .alias("low_review_rate"),
    )


def category_monthly_trend(ds: Dataset, review_mart: DataFrame) -> DataFrame:
    """Per (English category, purchase month): distinct orders, items, revenue, delay rate.

    Items whose order is absent or has no parsable purchase time are left out.
    """
    orders = review_mart.select(
        "order_id", purchase_month(PURCHASED).alias("purchase_month"), "is_delayed").where(
        F.col("purchase_month").isNotNull())
    rows = _english_items(ds).join(orders, "order_id", "inner")
    per_order = rows.groupBy("product_category_name_english", "purchase_month", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("price")).alias("price_c"),
        F.sum("is_delayed").alias("delayed_sum"),
        F.count("is_delayed").alias("delayed_n"),
    )
    return per_order.groupBy("product_category_name_english", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("items"),
        (F.sum("price_c") / 100.0).alias("revenue"),
        (F.sum("delayed_sum") / F.sum("delayed_n")).alias("delay_rate"),
    )


def delivery_segment_summary(experience_mart: DataFrame) -> DataFrame:
    """Per delivery-experience segment: orders, reviewed orders, mean score, low-review
    share and delivery time."""
    return experience_mart.groupBy("delivery_experience_segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed_orders"),
        F.avg("review_score").alias("avg_review_score"),
        mean_of("low_review_flag").alias("low_review_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def buyer_order_history(review_mart: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): orders, first and last purchase, total paid,
    mean review and whether they bought at least twice."""
    rows = review_mart.where(F.col("customer_unique_id").isNotNull())
    return rows.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
        F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("total_paid"),
        F.avg("review_score").alias("avg_review_score"),
    ).withColumn("repeat_buyer", F.col("orders") >= 2)



def seller_state_delivery_performance(ds: Dataset, ops_mart: DataFrame) -> DataFrame:
    """Per seller state over delivered orders with a delivery time: the supply-side twin of
    the per-buyer-state report.

    An order counts once in every state it shipped items from, so a multi-state order
    appears in each of them. Items whose seller is unknown form the NULL state. Delivery
    time, lateness and review are the order's; freight is the mean freight of the items the
    state shipped. Rows are first reduced to one per (state, order), which spreads a hot
    state over many tasks before the per-state step. Most orders first.
    """
    orders = ops_mart.where(F.col("delivered") & F.col("delivery_days").isNotNull()).select(
        "order_id", "delivery_days", "late", "review_score", "low_review")
    shipped = (ds.items.join(ds.merchants.select("seller_id", "seller_state"), "seller_id", "left")
               .groupBy("seller_state", "order_id").agg(
                   F.count(F.lit(1)).alias("n"),
                   F.sum(cents("freight_value")).alias("freight_c")))
    rows = shipped.join(orders, "order_id", "inner")
    return rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("items"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        share("late").alias("delay_rate"),
        (F.sum("freight_c") / F.sum("n") / 100.0).alias("avg_item_freight"),
        F.count("review_score").alias("reviewed_orders"),
        F.avg(F.when(F.col("review_score").isNotNull(), F.col("low_review").cast("double")))
        .alias("low_review_rate"),
    ).orderBy(F.desc("orders"), F.asc_nulls_last("seller_state"))


def review_answer_lag(reviews: DataFrame) -> DataFrame:
    """Per review score: how long buyers took to answer the satisfaction survey.

    The lag runs from ``review_creation_date`` (the survey is sent) to
    ``review_answer_timestamp`` (the buyer answers), over distinct review rows. A review whose
    two times do not both parse counts in ``reviews`` but not in the lag figures;
    ``next_day_share`` is the share of answered reviews answered within 24 hours. A NULL score
    is a group of its own, last.
    """
    lag = seconds_between(parse_timestamp("review_creation_date"),
                          parse_timestamp("review_answer_timestamp"))
    rows = dedupe_reviews(reviews).select("review_score", lag.alias("lag_s"))
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("lag_s").alias("answered_reviews"),
        (F.avg("lag_s") / 86400.0).alias("avg_answer_days"),
        (F.max("lag_s") / 86400.0).alias("max_answer_days"),
        F.avg(F.when(F.col("lag_s").isNotNull(), (F.col("lag_s") <= 86400).cast("double")))
        .alias("next_day_share"),
    ).orderBy(F.asc_nulls_last("review_score"))


def category_route_freight(ds: Dataset, review_mart: DataFrame,
                           low_score: float = LOW_SCORE) -> DataFrame:
    """Per English category and route: how much of the item price freight costs, same-state
    against cross-state, with the review outcome of the orders involved.

    The route compares the order's buyer state with the item's seller state (cross-state
    when either is NULL). Over item rows with an English category: distinct orders, item
    rows, price and freight sums, freight as a share of price, the mean order score, and the
    share of scored orders scored at most 2. Rows are first reduced to one per (category,
    route, order), which spreads a hot category over many tasks.
    """
    orders = review_mart.select("order_id", "customer_state", "review_score")
    items = item_enrichment(ds.items, ds.products, ds.category_names, ds.merchants).where(
        F.col("product_category_name_english").isNotNull())
    rows = items.join(orders, "order_id", "left")
    route = F.when(F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False)),
                   "same_state").otherwise("cross_state")
    per_order = rows.groupBy("product_category_name_english", route.alias("route_type"),
                             "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("price")).alias("price_c"),
        F.sum(cents("freight_value")).alias("freight_c"),
        F.max("review_score").alias("score"),
    )
    return per_order.groupBy("product_category_name_english", "route_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("items"),
        (F.sum("price_c") / 100.0).alias("revenue"),
        (F.sum("freight_c") / 100.0).alias("freight"),
        F.try_divide(F.sum("freight_c").cast("double"), F.sum("price_c")).alias("freight_share"),
        F.avg("score").alias("avg_review"),
        F.avg(F.when(F.col("score").isNotNull(), (F.col("score") <= low_score).cast("double")))
        .alias("low_review_rate"),
    ).orderBy("product_category_name_english", "route_type")


def purchase_weekday_hour(review_mart: DataFrame) -> DataFrame:
    """Per purchase weekday (ISO, Monday = 1) and hour of day: orders, paid revenue, mean
    review, delay rate and delivery time, in every status; for staffing and carrier cut-off
    planning. Orders without a parsable purchase time are left out."""
    ts = F.col(PURCHASED)
    rows = review_mart.where(ts.isNotNull()).select(
        (F.weekday(ts) + 1).alias("purchase_weekday"),
        F.date_format(ts, "EEEE").alias("weekday_name"),
        F.hour(ts).alias("purchase_hour"),
        "payment_value", "review_score", "is_delayed", "delivery_days")
    return rows.groupBy("purchase_weekday", "weekday_name", "purchase_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("revenue"),
        F.avg("review_score").alias("avg_review"),
        mean_of("is_delayed").alias("delay_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ).orderBy("purchase_weekday", "purchase_hour")


def seller_repeat_buyers(ds: Dataset, review_mart: DataFrame) -> DataFrame:
    """Per seller: distinct orders and persons (``customer_unique_id``) it sold to, how many
    of them bought from it in two or more orders, and the low-review rate of its scored
    orders.

    Orders whose buyer is unknown count in ``orders`` but not among buyers. Rows are reduced
    to one per (seller, order), then one per (seller, person), so a hot seller is spread
    over many tasks and the per-seller step combines partial sums before its shuffle. Most
    orders first.
    """
    orders = review_mart.select("order_id", "customer_unique_id", "low_review")
    per_order = ds.items.join(orders, "order_id", "inner").groupBy(
        "seller_id", "order_id", F.col("customer_unique_id").alias("buyer")).agg(
        F.max("low_review").alias("low_review"))
    per_buyer = per_order.groupBy("seller_id", "buyer").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("low_review").alias("low_n"),
        F.count("low_review").alias("scored_n"))
    known = F.col("buyer").isNotNull()
    per_seller = per_buyer.groupBy("seller_id").agg(
        F.sum("n").alias("orders"),
        F.count_if(known).alias("buyers"),
        F.count_if(known & (F.col("n") >= 2)).alias("repeat_buyers"),
        F.try_divide(F.sum("low_n").cast("double"), F.sum("scored_n")).alias("low_review_rate"))
    return per_seller.join(ds.merchants.select("seller_id", "seller_state"), "seller_id",
                           "left").select(
        "seller_id", "seller_state", "orders", "buyers", "repeat_buyers",
        F.try_divide(F.col("repeat_buyers").cast("double"), F.col("buyers"))
        .alias("repeat_buyer_share"),
        "low_review_rate",
    ).orderBy(F.desc("orders"), "seller_id")


# Product weight bands in grams: (label, lower bound inclusive), lightest first; a product
# without a weight falls in "unknown", listed last, and a negative weight in the lightest.
WEIGHT_BANDS = (("under_500g", 0), ("500g_to_2kg", 500), ("2kg_to_5kg", 2000),
                ("5kg_to_10kg", 5000), ("10kg_and_over", 10000))


def freight_weight_profile(ds: Dataset, review_mart: DataFrame) -> DataFrame:
    """Freight per item by product weight band and route, to tell size-driven from
    distance-driven freight.

    Over every item row: the product's weight band (``unknown`` without a weight or a known
    product) and the route (same-state when the buyer and the item's seller share a state,
    else cross-state). Per (band, route): items, mean weight, mean freight, freight as a share
    of price, and mean delivery time of the items' orders. Lightest band first.
    """
    weight = F.col("product_weight_g")
    band = F.when(weight.isNull(), "unknown")
    rank = F.when(weight.isNull(), len(WEIGHT_BANDS))
    for i, (label, lower) in reversed(list(enumerate(WEIGHT_BANDS))):
        band, rank = band.when(weight >= lower, label), rank.when(weight >= lower, i)
    band, rank = band.otherwise(WEIGHT_BANDS[0][0]), rank.otherwise(0)
    orders = review_mart.select("order_id", "customer_state", "delivery_days")
    rows = (ds.items.join(ds.products.select("product_id", "product_weight_g"), "product_id", "left")
            .join(ds.merchants.select("seller_id", "seller_state"), "seller_id", "left")
            .join(orders, "order_id", "left"))
    route = F.when(F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False)),
                   "same_state").otherwise("cross_state")
    return rows.groupBy(rank.alias("band_rank"), band.alias("weight_band"),
                        route.alias("route_type")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("product_weight_g").alias("avg_weight_g"),
        F.avg("freight_value").alias("avg_freight"),
        F.try_divide(F.sum(cents("freight_value")).cast("double"), F.sum(cents("price")))
        .alias("freight_share"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ).orderBy("band_rank", "route_type").drop("band_rank")


EARLY_DAYS = 7


def delivery_estimate_accuracy(ops_mart: DataFrame, early_days: float = EARLY_DAYS) -> DataFrame:
    """Per buyer state: how well the promised delivery date matches the delivery.

    Over delivered orders with a purchase, delivery and estimate time: the mean promised and
    actual days from purchase, the mean slack (estimate minus delivery, in days), the share
    delivered after the estimate, and the share delivered at least ``early_days`` before it,
    which marks estimates padded far beyond need. Most orders first.
    """
    rows = ops_mart.where(F.col("delivered") & F.col("delivery_days").isNotNull()
                          & F.col("promised_days").isNotNull())
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("promised_days").alias("avg_promised_days"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(-F.col("delay_days")).alias("avg_slack_days"),
        share(F.col("delay_days") > 0).alias("late_rate"),
        share(F.col("delay_days") <= -early_days).alias("early_share"),
    ).orderBy(F.desc("orders"), F.asc_nulls_last("customer_state"))


def fulfilment_stage_times(ops_mart: DataFrame) -> DataFrame:
    """Per dominant seller state: where delivery time goes, stage by stage.

    Over delivered orders with all four of purchase, approval, carrier hand-off and delivery
    times: mean days from purchase to approval, approval to hand-off (seller handling),
    hand-off to delivery (carrier transit) and purchase to delivery, and the late share.
    Stages can be negative when the stored times are out of order; they are kept as they
    are. Most orders first.
    """
    approved, carrier = "order_approved_at", "order_delivered_carrier_date"
    stamps = (PURCHASED, approved, carrier, DELIVERED)
    rows = ops_mart.where(F.col("delivered") & reduce(
        lambda a, b: a & b, [F.col(c).isNotNull() for c in stamps]))
    return rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between(PURCHASED, approved)).alias("avg_approval_days"),
        F.avg(days_between(approved, carrier)).alias("avg_handling_days"),
        F.avg(days_between(carrier, DELIVERED)).alias("avg_transit_days"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        share("late").alias("late_rate"),
    ).orderBy(F.desc("orders"), F.asc_nulls_last("seller_state"))


def seller_shipping_limit_breaches(ds: Dataset, ops_mart: DataFrame) -> DataFrame:
    """Per seller: how often items reach the carrier after their shipping limit.

    Over item rows whose shipping limit and order hand-off time both parse: items, items
    handed over strictly after the limit, the breach rate, and the mean hours past the
    limit among breaches. Item counts add up per seller, so a hot seller is combined
    map-side before its shuffle. Most breaches first.
    """
    carrier = ops_mart.select("order_id", "order_delivered_carrier_date")
    rows = ds.items.join(carrier, "order_id", "inner").select(
        "seller_id", parse_timestamp("shipping_limit_date").alias("limit_at"),
        "order_delivered_carrier_date").where(
        F.col("limit_at").isNotNull() & F.col("order_delivered_carrier_date").isNotNull())
    past = seconds_between("limit_at", "order_delivered_carrier_date")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(past > 0).alias("breaches"),
        share(past > 0).alias("breach_rate"),
        (F.avg(F.when(past > 0, past)) / 3600.0).alias("avg_breach_hours"),
    ).orderBy(F.desc("breaches"), "seller_id")


def buyer_cohort_retention(ds: Dataset) -> DataFrame:
    """Per month of first purchase and each month from it to the latest one: how many of the
    persons who first bought then bought in that month.

    Orders of any status count; those without a purchase time or a known buyer are left out.
    Months without buyers have a row too. A person's orders become the set of its months in
    one shuffle, and all further steps work on one row per pair of months.
    """
    orders = parse_order_timestamps(ds.orders).select(
        "customer_id", purchase_month(PURCHASED).alias("month")).where("month IS NOT NULL")
    persons = (orders.join(ds.buyers.select("customer_id", "customer_unique_id"), "customer_id")
               .where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id")
               .agg(F.collect_set("month").alias("months")))
    active = persons.select(F.array_min("months").alias("cohort_month"),
                            F.explode("months").alias("month")).groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers"))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "buyers"))).alias("buyers"),
        F.max("month").alias("last_month"))
    latest = F.max("last_month").over(Window.partitionBy(F.lit(1)))  # one row per month

    def first_day(month: Column) -> Column:
        return F.to_date(F.concat(month, F.lit("-01")))

    grid = cohorts.withColumn("latest", latest).select(
        "cohort_month", "buyers", F.explode(F.sequence(
            first_day(F.col("cohort_month")), first_day(F.col("latest")),
            F.expr("INTERVAL 1 MONTH"))).alias("day")).withColumn(
        "purchase_month", purchase_month("day"))
    return grid.select(
        "cohort_month", "purchase_month",
        F.col("buyers")[F.col("cohort_month")].alias("cohort_buyers"),
        F.coalesce(F.try_element_at("buyers", F.col("purchase_month")), F.lit(0).cast("bigint"))
        .alias("active_buyers"),
    ).withColumn("retention_rate", F.col("active_buyers") / F.col("cohort_buyers"))


def city_delivery_outliers(ds: Dataset, min_orders: int = MIN_SUPPORT) -> DataFrame:
    """Delivery time and delay rate of each buyer city with at least ``min_orders`` delivered
    orders beside those of its whole state, the city with the largest excess delay first.

    Case and outer white space of city and state don't matter. Orders without a delivery
    time or whose buyer has no state are left out. State figures add up the city rows, small
    cities included.
    """
    orders = parse_order_timestamps(ds.orders).where(
        exactly("order_status", "delivered") & F.col(DELIVERED).isNotNull())
    buyers = ds.buyers.select("customer_id",
                              F.upper(trimmed("customer_state")).alias("customer_state"),
                              F.lower(trimmed("customer_city")).alias("customer_city"))
    seconds = seconds_between(PURCHASED, DELIVERED)
    cities = orders.join(buyers.where("customer_state <> ''"), "customer_id").groupBy(
        "customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(seconds).alias("seconds"),
        F.count(seconds).alias("timed"),
        F.count_if(F.col(DELIVERED) > F.col(ESTIMATED)).alias("late"))
    state = Window.partitionBy("customer_state")
    whole = {c: F.sum(c).over(state) for c in ("orders", "seconds", "timed", "late")}
    return cities.select(
        "customer_state", "customer_city", "orders",
        F.try_divide("seconds", "timed").alias("city_seconds"),
        (F.col("late") / F.col("orders")).alias("delay_rate"),
        F.try_divide(whole["seconds"], whole["timed"]).alias("state_seconds"),
        (whole["late"] / whole["orders"]).alias("state_delay_rate"),
    ).where(F.col("orders") >= min_orders).select(
        "customer_state", "customer_city", "orders",
        (F.col("city_seconds") / 86400.0).alias("avg_delivery_days"), "delay_rate",
        (F.col("state_seconds") / 86400.0).alias("state_avg_delivery_days"), "state_delay_rate",
    ).orderBy(F.desc(F.col("delay_rate") - F.col("state_delay_rate")))


def revenue_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Why the revenue paid differs from the value of the items sold, to the cent: cause, orders, amount.

    ``repeated_payment`` holds what exact copies of payment rows add. Without these, each order whose
    totals differ has one cause: ``payment_without_items``, ``items_without_payment``, ``paid_more`` or
    ``paid_less``. The five amounts add up to all payments less all prices and freight. Missing values count
    as 0, and every cause has its row.
    """
    def whole(value) -> Column:
        return F.coalesce(cents(value), F.lit(0))

    # Partitioned by order, copies and orders are counted in one shuffle.
    rows = by_order(payments).groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("copies"))
    paid = rows.groupBy("order_id").agg(
        F.sum(whole("payment_value")).alias("paid"), F.max("copies").alias("copies"),
        F.sum(whole("payment_value") * (F.col("copies") - 1)).alias("repeated"))
    sold = items.groupBy("order_id").agg(F.sum(whole("price") + whole("freight_value")).alias("sold"))
    both = paid.join(sold, "order_id", "full")
    more = F.col("paid") - F.col("sold")
    causes = {
        "repeated_payment": (F.col("copies") > 1, F.col("repeated")),
        "payment_without_items": (F.col("sold").isNull(), F.col("paid")),
        "items_without_payment": (F.col("paid").isNull(), -F.col("sold")),
        "paid_more": (more > 0, more),
        "paid_less": (more < 0, more),
    }
    totals = both.agg(*[F.struct(
        F.lit(cause).alias("cause"), F.count_if(applies).alias("orders"),
        (F.coalesce(F.sum(F.when(applies, amount)), F.lit(0)) / 100.0).alias("amount")).alias(cause)
        for cause, (applies, amount) in causes.items()])
    return totals.select(F.inline(F.array(*causes)))


#: A letter or decimal digit with the letters, digits and combining marks that follow it.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def low_review_terms(reviews: DataFrame, low_score: int = LOW_SCORE) -> DataFrame:
    """Per term of the review comments, how many reviews hold it and how many of these have a low score.

    ``lift`` compares the term's share of low scores with that of all comments: above 1, the term goes
    with complaints; NULL when no score is low. Case and repetition within a comment don't matter. Only
    scored reviews with a comment count, and exact copies of a row count once.
    """
    rows = dedupe_reviews(reviews).where("review_score IS NOT NULL AND review_comment_message IS NOT NULL")
    rows = rows.select((F.col("review_score") <= low_score).alias("low"),
                       F.lower("review_comment_message").alias("message"))
    found = rows.select("low", F.explode(F.array_distinct(F.regexp_extract_all("message", F.lit(TERM), F.lit(0)))).alias("term"))
    terms = found.groupBy("term").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews"))
    usual = rows.agg(share("low").alias("usual"))  # one row
    rate = F.col("low_reviews") / F.col("reviews")
    return terms.crossJoin(F.broadcast(usual)).select(
        "term", "reviews", "low_reviews", rate.alias("low_review_rate"), F.try_divide(rate, F.col("usual")).alias("lift"))
