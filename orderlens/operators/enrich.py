"""Dimension joins: English category names, product categories and seller states.

Dimension joins are plain left equi-joins. Adaptive execution turns one into a broadcast join
when the dimension's runtime size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
and keeps a shuffle join otherwise, so a dimension that grows with the data is never shipped
whole to every task. Skew on a hot product or seller is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def translate_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category and a resolved label.

    ``product_category_name_english`` matches the Portuguese name exactly, else NULL;
    ``category`` is the English name, else the Portuguese name, else ``unknown``.
    Translation keys are unique in the input, so the left join keeps one row per product.
    """
    names = category_names.select("product_category_name", "product_category_name_english")
    return (
        products.select("product_id", "product_category_name")
        .join(names, "product_category_name", "left")
        .select(
            "product_id", "product_category_name", "product_category_name_english",
            F.coalesce("product_category_name_english", "product_category_name",
                       F.lit(UNKNOWN)).alias("category"),
        )
    )


def item_enrichment(items: DataFrame, products: DataFrame, category_names: DataFrame,
                    merchants: DataFrame | None = None) -> DataFrame:
    """Item rows with ``category``, ``product_category_name_english`` and ``seller_state``.

    Every item row stays, repeats and unknown products or sellers included: an unknown
    product gets category ``unknown`` and a NULL English name, an unknown seller a NULL state.
    Without ``merchants`` the seller state is left out.
    """
    cats = translate_products(products, category_names).select(
        "product_id", "category", "product_category_name_english")
    out = items.join(cats, "product_id", "left")
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
            F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
            "product_category_name_english"]
    if merchants is not None:
        out = out.join(merchants.select("seller_id", "seller_state"), "seller_id", "left")
        cols.append("seller_state")
    return out.select(*cols)
