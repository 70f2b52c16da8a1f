"""Grouping categorical levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.columns import as_column


def group_by_keyword(value, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """The label of the first (keyword, label) rule whose keyword the text contains.

    Matching is case-sensitive substring search; null stays null.
    """
    v = as_column(value)
    out = None
    for keyword, label in rules:
        cond = v.contains(keyword)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(v.isNotNull(), out.otherwise(F.lit(default)))


def keep_levels(value, keep: Sequence[str], other: str) -> Column:
    """The value itself when it is one of ``keep`` (exact text), else ``other``; null stays null."""
    v = as_column(value)
    return F.when(v.isin(list(keep)), v).when(v.isNotNull(), F.lit(other))


def remap_levels(value, groups: Mapping[str, Sequence[str]]) -> Column:
    """Replace listed values by their group name; unlisted values pass through."""
    v = as_column(value)
    out = None
    for label, members in groups.items():
        cond = v.isin(list(members))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(v)
