"""Repeatable pseudo-random draws from keys.

A draw depends only on its seed and key text, never on partitioning, so
reruns agree. The first 32 bits of md5 are used, which any SQL engine
with md5 can reproduce.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.columns import as_column


def uniform(seed: int, salt: str, *keys) -> Column:
    """A draw in [0, 1) from md5 of 'seed:salt:key...'."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[as_column(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def poisson_one(u) -> Column:
    """A Poisson(1) count from a uniform draw, by inverting the distribution function."""
    u = as_column(u)
    cdf, term, out = 0.0, math.exp(-1.0), None
    for k in range(0, 12):
        cdf += term
        cond = u < F.lit(cdf)
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
        term /= k + 1
    return out.otherwise(F.lit(12))
