"""Delivery promises that past deliveries support, tested on later orders."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import SECONDS_PER_DAY, exactly, seconds_between
from orderlens.operators.cleaning import parse_order_timestamps
from orderlens.operators.rollups import modal_seller_state
from orderlens.plans.chronology import bought_latest
from orderlens.plans.marts import DELIVERED, ESTIMATED, PURCHASED
from orderlens.plans.reports import MIN_SUPPORT
from orderlens.sources.tables import Dataset

TEST_SHARE = 0.20
ROUTE = ("customer_state", "seller_state")


def route_promise_backtest(ds: Dataset, keep: float = 0.95, min_orders: int = MIN_SUPPORT) -> DataFrame:
    """Per route (buyer state, dominant seller state) the promise that ``keep`` of its past deliveries met,
    against the promises made to the latest 20 % of orders.

    ``new_promise_days`` is the smallest whole number of days that held for at least ``keep`` of the past
    orders. Over the test orders, ``current_promise_days`` is the mean promise, and ``current_kept`` and
    ``new_kept`` are the shares delivered within the one or the other. Routes need ``min_orders`` past
    orders and one test order; an unknown state is a value of its own.

    One pass counts orders per route and whole day of delivery time; running sums over these
    few rows give the exact quantile, so no delivery times are sorted or collected.
    """
    orders = parse_order_timestamps(ds.orders).where(
        exactly("order_status", "delivered") & F.col(DELIVERED).isNotNull() & F.col(PURCHASED).isNotNull()
        & F.col(ESTIMATED).isNotNull())
    is_test = bought_latest(orders, TEST_SHARE)
    items = ds.items.join(ds.merchants.select("seller_id", "seller_state"), "seller_id", "left")
    routed = (orders.withColumn("is_test", is_test)
              .join(ds.buyers.select("customer_id", "customer_state"), "customer_id", "left")
              .join(modal_seller_state(items), "order_id", "left"))
    days = F.ceil(seconds_between(PURCHASED, DELIVERED) / F.lit(SECONDS_PER_DAY)).cast("int")
    per_day = routed.groupBy(*ROUTE, days.alias("days")).agg(
        F.count_if(~F.col("is_test")).alias("past"), F.count_if("is_test").alias("test"),
        F.sum(F.when(F.col("is_test"), seconds_between(PURCHASED, ESTIMATED))).alias("promised"),
        F.count_if(F.col("is_test") & (F.col(DELIVERED) <= F.col(ESTIMATED))).alias("kept"))
    route = Window.partitionBy(*ROUTE)
    share = Fraction(str(keep))
    held = F.sum("past").over(route.orderBy("days")) * share.denominator >= (
        F.sum("past").over(route) * share.numerator)
    promised = per_day.withColumn("held", held).withColumn(
        "new_promise_days", F.min(F.when(F.col("held"), F.col("days"))).over(route))
    test_orders = F.sum("test")
    return promised.groupBy(*ROUTE, "new_promise_days").agg(
        F.sum("past").alias("past_orders"), test_orders.alias("test_orders"),
        F.try_divide(F.sum("promised") / F.lit(SECONDS_PER_DAY), test_orders).alias("current_promise_days"),
        F.try_divide(F.sum("kept"), test_orders).alias("current_kept"),
        F.try_divide(F.sum(F.when(F.col("days") <= F.col("new_promise_days"), F.col("test")).otherwise(0)),
                     test_orders).alias("new_kept"),
    ).where((F.col("past_orders") >= min_orders) & (F.col("test_orders") > 0)).select(
        *ROUTE, "past_orders", "test_orders", "new_promise_days", "current_promise_days", "current_kept", "new_kept")
