"""What was given during each stay: combinations and courses of medications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.time import duration_hours, elapsed, epoch_hours
from staylens.operators.baskets import count_pairs
from staylens.operators.ordered import with_previous


def given_doses(emar: DataFrame) -> DataFrame:
    """Events that gave a named medication during a stay."""
    given = F.col("event_txt").isin(list(presets.GIVEN_EVENTS))
    return emar.where(given & F.col("medication").isNotNull() & F.col("admission_id").isNotNull())


def _stays(clean: DataFrame) -> DataFrame:
    stay = duration_hours(elapsed("admission_time", "discharge_time"))
    return clean.select("admission_id", "admission_time", stay.alias("duration_hours")).dropDuplicates(["admission_id"])


def medication_combinations(clean: DataFrame, emar: DataFrame) -> DataFrame:
    """Pairs of medications given in the same stay, with the number and mean hours of such stays."""
    taken = given_doses(emar).select("admission_id", "medication").distinct()
    items = taken.join(_stays(clean).select("admission_id", "duration_hours"), "admission_id")
    pairs = count_pairs(items, "admission_id", "medication", "duration_hours")
    return pairs.toDF("medication_a", "medication_b", "admissions", "mean_hours")


def medication_regimens(clean: DataFrame, emar: DataFrame) -> DataFrame:
    """Start, doses, course length and longest gap of each medication in each stay.

    Copies of an event count once. The gaps are found over ranges of all doses in order, so a stay
    that holds a large share of them is not a single task.
    """
    doses = given_doses(emar).select("admission_id", "medication", "emar_id", "chart_time").distinct()
    spaced = with_previous(doses, ["admission_id", "medication"], ["chart_time", "emar_id"], F.col("chart_time"), "previous_time")
    courses = spaced.groupBy("admission_id", "medication").agg(
        F.count("*").alias("doses"),
        F.min("chart_time").alias("first_time"),
        F.max("chart_time").alias("last_time"),
        F.max(elapsed("previous_time", "chart_time")).alias("longest_gap"),
    )
    return courses.join(_stays(clean), "admission_id").select(
        "admission_id",
        "medication",
        "doses",
        epoch_hours(elapsed("admission_time", "first_time")).alias("first_dose_hours"),
        epoch_hours(elapsed("first_time", "last_time")).alias("course_hours"),
        epoch_hours("longest_gap").alias("longest_gap_hours"),
        "duration_hours",
    )
