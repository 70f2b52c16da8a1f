"""Mapping codes to categories through text ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.columns import as_column


def bucket_code_ranges(code, ranges: Sequence[tuple[str, str, str]], default: str, match: str = "text") -> Column:
    """The label of the first (label, low, high) range holding the code, else ``default``.

    ``match='text'`` compares the whole code with the bounds in binary text
    order; ``'prefix'`` compares only its first two characters, so a code
    shorter than two characters gets the default.
    """
    c = as_column(code)
    key = c if match == "text" else F.when(F.length(c) >= 2, F.substring(c, 1, 2))
    out = None
    for label, low, high in ranges:
        cond = key.between(F.lit(low), F.lit(high))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))
