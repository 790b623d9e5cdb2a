"""Column-level building blocks: timestamp parsing, durations, money sums and flags."""

from orderlens.functions.columns import (
    days_between, exactly, false_if_null, mean_of, money_avg, money_sum, share,
)
from orderlens.functions.timestamps import (
    is_malformed, is_missing_text, parse_timestamp, purchase_month,
)

__all__ = [
    "days_between", "exactly", "false_if_null", "is_malformed", "is_missing_text",
    "mean_of", "money_avg", "money_sum", "parse_timestamp", "purchase_month", "share",
]
