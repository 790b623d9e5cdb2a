"""How many orders were waiting at each step on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import exactly
from orderlens.operators.cleaning import parse_order_timestamps
from orderlens.plans.marts import DELIVERED, ESTIMATED, PURCHASED

COUNTS = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue")


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Open orders at the end of each day from the first to the last purchase, by the furthest step reached:
    ``awaiting_approval``, ``awaiting_carrier`` or ``in_transit``; ``overdue`` counts those past their promise.

    Left out are orders without a purchase time, canceled or unavailable ones, and those marked delivered
    without a delivery time. An order that never arrives stays open. Each order only adds one where it enters a
    count and takes one away where it leaves, so a running sum over the days gives the position.
    """
    status = F.col("order_status")
    known = parse_order_timestamps(orders).where(
        F.col(PURCHASED).isNotNull() & ~(exactly(status, "canceled") | exactly(status, "unavailable"))
        & ~(exactly(status, "delivered") & F.col(DELIVERED).isNull()))
    never = F.lit("9999-12-31").cast("date")

    def day(time: str) -> Column:
        return F.coalesce(F.to_date(time), never).alias(time)

    days = known.select(*[day(c) for c in (
        PURCHASED, "order_approved_at", "order_delivered_carrier_date", DELIVERED, ESTIMATED)])
    bought, approved, shipped, arrived, promised = (F.col(c) for c in days.columns)
    spans = {"awaiting_approval": (bought, F.least(approved, shipped, arrived)),
             "awaiting_carrier": (F.greatest(bought, approved), F.least(shipped, arrived)),
             "in_transit": (F.greatest(bought, shipped), arrived),
             "overdue": (F.greatest(bought, promised), arrived)}
    steps = [F.struct(at.alias("day"), *[F.lit(change if c == name else 0).alias(c) for c in COUNTS],
                      (start < stop).alias("real"), F.lit(False).alias("bought"))
             for name, (start, stop) in spans.items() for at, change in ((start, 1), (stop, -1))]
    steps.append(F.struct(bought.alias("day"), *[F.lit(0).alias(c) for c in COUNTS],
                          F.lit(True).alias("real"), F.lit(True).alias("bought")))
    changes = days.select(F.inline(F.array(*steps))).where("real").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.bool_or("bought").alias("bought"))
    ends = changes.where("bought").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day")  # one row a day
    return calendar.join(changes, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c) for c in COUNTS])
