"""Where the test tables lie: folders below the one that TEST_DATA_DIR names."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLE_NAMES = ["shop_orders", "order_items", "order_payments", "order_reviews", "buyers",
               "merchants", "products", "category_names"]


def odd_dir() -> str | None:
    """The small table set with NULLs, repeated rows and repeated keys, when present."""
    path = os.path.join(DATA_ROOT, "odd")
    return path if os.path.isdir(path) else None
