"""Per-order rollups of item, payment and review rows.

Each child table is aggregated by ``order_id`` with built-in aggregates, and every per-order
figure drawn from one table comes out of one aggregation, so a mart shuffles each child
table once (the dominant product category is the one extra pass over items, since it needs
counts per category first):

- :func:`item_facts`: counts, exact distinct products and sellers, money sums, the modal
  seller state and each order's first known English category and seller.
- :func:`payment_facts`: one two-level aggregation, first per (order, payment type) and then
  per order, gives totals, the dominant type and the sorted list of types. The input is
  hash-partitioned by ``order_id`` first (:func:`by_order`); that partitioning satisfies both
  groupings, so the two levels share one shuffle.
- :func:`review_facts`: mean score, counts, the low-review flag and comment presence.
- :func:`category_facts`: the dominant product category, two-level like payments.

Groups are the rows of one order; nothing is collected to the driver. The single-purpose
functions below project one rollup out of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import cents
from orderlens.operators.enrich import UNKNOWN


def by_order(df: DataFrame) -> DataFrame:
    """Hash-partition rows by ``order_id`` so a two-level per-order rollup shuffles once."""
    return df.repartition("order_id")


def _first_known(c: str) -> Column:
    """Value of ``c`` on the lowest ``order_item_id`` among rows where it is not NULL."""
    return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("order_item_id")))


def item_facts(items: DataFrame) -> DataFrame:
    """Per-order item figures in one aggregation.

    Always: ``items_count`` (non-NULL ``order_item_id``), ``item_rows`` (all rows),
    ``unique_products`` and ``sellers_count`` (exact distinct non-NULL ids), ``revenue`` and
    ``freight`` (exact sums, NULL when all values are). With a ``seller_state`` column:
    the modal state (most rows, smallest on a tie, ``unknown`` if none). With a
    ``product_category_name_english`` column: the first non-NULL English category and the
    first non-NULL seller in item order, each chosen on its own.
    """
    aggs = [
        F.count("order_item_id").alias("items_count"),
        F.count(F.lit(1)).alias("item_rows"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("sellers_count"),
        (F.sum(cents("price")) / 100.0).alias("revenue"),
        (F.sum(cents("freight_value")) / 100.0).alias("freight"),
    ]
    if "seller_state" in items.columns:
        aggs.append(F.coalesce(F.mode("seller_state", deterministic=True), F.lit(UNKNOWN))
                    .alias("seller_state"))
    if "product_category_name_english" in items.columns:
        aggs += [_first_known("product_category_name_english")
                 .alias("first_category_english"),
                 _first_known("seller_id").alias("first_seller_id")]
    return items.groupBy("order_id").agg(*aggs)


def payment_facts(payments: DataFrame, sep: str = "|") -> DataFrame:
    """Per-order payment figures from one two-level aggregation.

    ``payment_value`` (exact sum, NULL when all are), ``payment_installments`` (largest),
    ``payment_rows`` (all rows, repeats included), ``primary_payment_type`` (non-NULL type
    on most rows; ties to the smallest lowest ``payment_sequential``, then code-point order;
    ``unknown`` if none) and ``payment_types`` (distinct non-NULL types sorted by code point,
    joined by ``sep``; NULL if none).
    """
    per_type = by_order(payments).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("payment_sequential").alias("first_seq"),
        F.sum(cents("payment_value")).alias("value_cents"),
        F.max("payment_installments").alias("max_installments"),
    )
    rank = F.struct(F.col("payment_type").isNull(), -F.col("n"), F.col("first_seq"),
                    F.col("payment_type"))
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'")
    return per_type.groupBy("order_id").agg(
        (F.sum("value_cents") / 100.0).alias("payment_value"),
        F.max("max_installments").alias("payment_installments"),
        F.sum("n").alias("payment_rows"),
        F.coalesce(F.min_by("payment_type", rank), F.lit(UNKNOWN)).alias("primary_payment_type"),
        F.expr(f"listagg(payment_type, '{sep_sql}') WITHIN GROUP (ORDER BY payment_type)")
        .alias("payment_types"),
    )


def review_facts(reviews: DataFrame) -> DataFrame:
    """Per-order review figures in one aggregation.

    ``review_score`` (mean non-NULL score as a double, NULL if none), ``review_count``
    (non-NULL ``review_id``), ``review_rows`` (all rows), ``low_review_flag`` (1 when the mean
    is at most 2, else 0, also 0 without a score) and ``has_review_comment`` (any non-NULL
    message; blank text counts). Every stored row counts, repeats included.
    """
    score = F.avg(F.col("review_score").cast("double"))
    return reviews.groupBy("order_id").agg(
        score.alias("review_score"),
        F.count("review_id").alias("review_count"),
        F.count(F.lit(1)).alias("review_rows"),
        F.coalesce((score <= 2).cast("int"), F.lit(0)).alias("low_review_flag"),
        F.bool_or(F.col("review_comment_message").isNotNull()).alias("has_review_comment"),
    )


def category_facts(enriched_items: DataFrame) -> DataFrame:
    """The resolved category held by the most item rows of each order.

    Ties go to the category whose lowest ``order_item_id`` is smallest.
    """
    per_value = by_order(enriched_items).groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_item_id").alias("first_item"))
    return per_value.groupBy("order_id").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("first_item"), F.col("category")))
        .alias("primary_category"))


# Single-purpose projections.

def item_rollup(items: DataFrame) -> DataFrame:
    """Item count, distinct products and sellers, and price and freight sums (0 if all NULL)."""
    return item_facts(items).select(
        "order_id", "items_count", "unique_products", "sellers_count",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Amount paid (0 if all NULL), largest installment count and number of payment rows."""
    return payment_facts(payments).select(
        "order_id", F.coalesce("payment_value", F.lit(0.0)).alias("payment_value"),
        "payment_installments", "payment_rows")


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Mean score and number of reviews per order."""
    return review_facts(reviews).select("order_id", "review_score", "review_count")


def primary_payment_type(payments: DataFrame) -> DataFrame:
    return payment_facts(payments).select("order_id", "primary_payment_type")


def payment_types(payments: DataFrame, sep: str = "|") -> DataFrame:
    return payment_facts(payments, sep).select("order_id", "payment_types")


def comment_flag(reviews: DataFrame) -> DataFrame:
    return review_facts(reviews).select("order_id", "has_review_comment")


def modal_seller_state(items_with_state: DataFrame) -> DataFrame:
    return item_facts(items_with_state).select("order_id", "seller_state")


def primary_category(enriched_items: DataFrame) -> DataFrame:
    return category_facts(enriched_items)


def first_item(enriched_items: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each order's first known English category and seller, with that seller's state."""
    firsts = item_facts(enriched_items.drop("seller_state")).select(
        "order_id",
        F.col("first_category_english").alias("product_category_name_english"),
        F.col("first_seller_id").alias("seller_id"))
    return firsts.join(merchants.select("seller_id", "seller_state"), "seller_id", "left").select(
        "order_id", "product_category_name_english", "seller_id", "seller_state")
