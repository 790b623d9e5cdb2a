"""Parsing lifecycle timestamps stored as text.

A value parses when, after trimming surrounding white space, it has exactly the form
``YYYY-MM-DD HH:MM:SS`` and names a real calendar date and time of day; the result is a
zone-free timestamp. Anything else becomes NULL and never fails the job. Each value's result
depends only on its own text, so the expressions stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import as_column

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

WHITE_SPACE = " \t\n\x0b\f\r"

# Text that marks a value as absent rather than malformed, after trimming.
MISSING_TOKENS = ("", "NA")


def trimmed(value) -> Column:
    """The text without leading or trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(as_column(value), F.lit(WHITE_SPACE))


def parse_timestamp(value) -> Column:
    """Zone-free timestamp of a strict ``YYYY-MM-DD HH:MM:SS`` text, else NULL."""
    text = trimmed(value)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_missing_text(value) -> Column:
    """True when the text is NULL, empty, white space only, or ``NA``."""
    text = trimmed(value)
    return F.coalesce(text.isin(*MISSING_TOKENS), F.lit(True))


def is_malformed(value) -> Column:
    """True when the text is present but does not parse."""
    return ~is_missing_text(value) & parse_timestamp(value).isNull()


def purchase_month(ts) -> Column:
    """``YYYY-MM`` of a timestamp, NULL when it is NULL."""
    return F.date_format(as_column(ts), "yyyy-MM")
