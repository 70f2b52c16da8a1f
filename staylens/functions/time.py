"""Time and interval expressions.

Durations are Spark day-time intervals (exact to the microsecond). They are
turned into numbers through an ``interval second`` cast, which gives exact
decimal seconds without going through a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.columns import as_column


def elapsed(start, end) -> Column:
    """``end - start`` as a day-time interval; null when either is null."""
    return as_column(end) - as_column(start)


def days(n: int) -> Column:
    """A literal interval of ``n`` whole days."""
    return F.make_dt_interval(F.lit(n))


def interval_seconds(interval) -> Column:
    """Signed total seconds of a day-time interval, as decimal(20,6)."""
    return as_column(interval).cast("interval second").cast("decimal(20,6)")


def whole_seconds(interval) -> Column:
    """Signed whole seconds of an interval, truncated toward zero, as bigint."""
    return interval_seconds(interval).cast("bigint")


def interval_micros(interval) -> Column:
    """Signed total microseconds of an interval, as bigint."""
    return (interval_seconds(interval) * F.lit(1000000)).cast("bigint")


def epoch_hours(interval) -> Column:
    """Signed, unrounded hours of an interval, as double (microseconds / 3.6e9)."""
    return interval_micros(interval).cast("double") / F.lit(3600000000.0)


def duration_hours(interval) -> Column:
    """Hours of an interval with seconds discarded, rounded half away from zero to 4 places.

    Days, hours and minutes carry the interval's sign, so the whole minutes
    are the total seconds truncated toward zero; 2 days 05:20:59 gives 53.3333.
    """
    i = as_column(interval)
    minutes = (
        F.extract(F.lit("DAY"), i).cast("decimal(20,0)") * 1440
        + F.extract(F.lit("HOUR"), i) * 60
        + F.extract(F.lit("MINUTE"), i)
    )
    return F.round(minutes / F.lit(60), 4).cast("decimal(18,4)")


def zero_interval() -> Column:
    """A zero-length day-time interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0))
