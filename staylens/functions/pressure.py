"""Blood-pressure expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.columns import as_column
from staylens.functions.numeric import PLAIN_DECIMAL, to_numeric


def split_blood_pressure(reading, on_error: str = "null") -> tuple[Column, Column]:
    """Systolic and diastolic numbers of a 'sbp/dbp' text reading.

    Systolic is the text before the first '/', diastolic the text after it
    up to any second '/'. A missing or unreadable part is null.
    """
    r = as_column(reading)
    sbp = F.split_part(r, F.lit("/"), F.lit(1))
    dbp = F.when(r.contains("/"), F.split_part(r, F.lit("/"), F.lit(2)))
    return to_numeric(sbp, on_error=on_error), to_numeric(dbp, on_error=on_error)


def is_pressure_reading(reading) -> Column:
    """True when the text is two plain decimal numbers joined by one '/'."""
    r = as_column(reading)
    parts = F.split(r, "/")
    return F.coalesce(
        (F.size(parts) == 2)
        & F.trim(parts.getItem(0)).rlike(PLAIN_DECIMAL)
        & F.trim(parts.getItem(1)).rlike(PLAIN_DECIMAL),
        F.lit(False),
    )


def mean_arterial_pressure(sbp, dbp) -> Column:
    """(sbp + 2 * dbp) / 3, rounded half away from zero to 2 places."""
    return F.round((as_column(sbp) + 2 * as_column(dbp)) / F.lit(3), 2).cast("decimal(18,2)")
