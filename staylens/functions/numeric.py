"""Reading numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.columns import as_column

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def to_numeric(text, decimal_type: str = "decimal(18,4)", on_error: str = "null") -> Column:
    """Text read as a decimal after trimming spaces.

    With ``on_error='null'`` text that is not a plain decimal number gives
    null; with ``'raise'`` it fails the query, as a strict cast does.
    """
    t = F.trim(as_column(text))
    if on_error == "raise":
        return t.cast(decimal_type)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(decimal_type))


def is_plain_decimal(text) -> Column:
    """True when trimmed text is one plain decimal number."""
    return F.coalesce(F.trim(as_column(text)).rlike(PLAIN_DECIMAL), F.lit(False))
