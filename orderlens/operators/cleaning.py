"""Typing, quarantine, de-duplication and integrity checks over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import is_malformed, parse_timestamp
from orderlens.sources.schemas import ORDER_TIMESTAMPS
from orderlens.sources.tables import Dataset


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """The order table with its five lifecycle texts parsed to zone-free timestamps.

    Ids and status are copied unchanged; malformed or missing values become NULL.
    """
    return orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def _bad_columns(orders: DataFrame) -> DataFrame:
    names = [F.when(is_malformed(c), F.lit(c)) for c in ORDER_TIMESTAMPS]
    # concat_ws skips NULLs, so only malformed column names are joined, in table order.
    return orders.withColumns({
        "bad_columns": F.concat_ws(",", *names),
        "bad_count": reduce(lambda a, b: a + b,
                            [is_malformed(c).cast("int") for c in ORDER_TIMESTAMPS]),
    })


def quarantine_malformed_timestamps(orders: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Orders with at least one lifecycle timestamp that is present but unparsable.

    ``bad_columns`` lists the malformed columns in table order, joined by a comma;
    ``bad_count`` is their number. Missing values (NULL, blank, ``NA``) are not malformed.
    With ``keep_raw`` the raw order row is kept alongside.
    """
    flagged = _bad_columns(orders).where(F.col("bad_count") > 0)
    if keep_raw:
        return flagged.select("order_id", "bad_columns", "bad_count",
                              *[c for c in orders.columns if c != "order_id"])
    return flagged.select("order_id", "bad_columns", "bad_count")


def split_clean_and_quarantined(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed orders, quarantined raw orders); every order lands in exactly one."""
    flagged = _bad_columns(orders)
    clean = parse_order_timestamps(flagged.where(F.col("bad_count") == 0))
    bad = flagged.where(F.col("bad_count") > 0).select(
        "order_id", "bad_columns", "bad_count",
        *[c for c in orders.columns if c != "order_id"])
    return clean, bad


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column exactly with NULL equal to NULL.

    ``distinct`` aggregates partially before its shuffle, so exact copies collapse map-side.
    """
    return df.distinct()


def dedupe_payments(payments: DataFrame) -> DataFrame:
    return dedupe_rows(payments)


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    return dedupe_rows(reviews)


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.groupBy().agg(F.count(F.lit(1)).alias("failed_rows")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failed_rows")


def _surplus(df: DataFrame, keys: list[str], table: str, check: str) -> DataFrame:
    """Rows minus distinct key combinations: one shuffle on the key, then a global sum."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy().agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("failed_rows")
    ).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failed_rows")


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
             table: str, check: str) -> DataFrame:
    refs = child.where(F.col(key).isNotNull()).select(key)
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return _count(refs.join(parents, key, "left_anti"), table, check)


def dataset_quality_checks(ds: Dataset) -> DataFrame:
    """Rows failing each fixed integrity check, zero counts included.

    Checks: duplicate keys, exact repeats, orphan references, untranslated categories and
    malformed timestamps. Matching is exact text. Each check is a distributed aggregate or
    anti-join; only one count per check reaches the result.
    """
    checks = [
        _surplus(ds.orders, ["order_id"], "shop_orders", "duplicate_key"),
        _orphans(ds.orders, "customer_id", ds.buyers, "customer_id",
                 "shop_orders", "orphan_customer"),
        _count(quarantine_malformed_timestamps(ds.orders), "shop_orders", "malformed_timestamp"),
        _surplus(ds.items, ["order_id", "order_item_id"], "order_items", "duplicate_key"),
        _orphans(ds.items, "order_id", ds.orders, "order_id", "order_items", "orphan_order"),
        _orphans(ds.items, "product_id", ds.products, "product_id",
                 "order_items", "orphan_product"),
        _orphans(ds.items, "seller_id", ds.merchants, "seller_id",
                 "order_items", "orphan_seller"),
        _surplus(ds.payments, ds.payments.columns, "order_payments", "repeated_row"),
        _orphans(ds.payments, "order_id", ds.orders, "order_id",
                 "order_payments", "orphan_order"),
        _surplus(ds.reviews, ds.reviews.columns, "order_reviews", "repeated_row"),
        _orphans(ds.reviews, "order_id", ds.orders, "order_id", "order_reviews", "orphan_order"),
        _orphans(ds.products.select("product_category_name"), "product_category_name",
                 ds.category_names, "product_category_name",
                 "products", "untranslated_category"),
    ]
    return reduce(DataFrame.unionByName, checks)
