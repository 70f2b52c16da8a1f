"""How full the hospital is, and stays of one patient that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.time import elapsed
from staylens.operators.ordered import running_total, with_previous


def admission_congestion(clean: DataFrame) -> DataFrame:
    """The number of other stays under way when each stay begins.

    Stays add one when they begin and take one away when they end. The changes are summed for each
    instant, and a running total over all instants in order gives the stays under way after it.
    """
    begins = clean.select(F.col("admission_time").alias("at"), F.lit(1).alias("change"))
    ends = clean.select(F.col("discharge_time").alias("at"), F.lit(-1).alias("change"))
    changes = begins.unionAll(ends).groupBy("at").agg(F.sum("change").alias("change"))
    level = running_total(changes, [], ["at"], F.col("change"), "level").select("at", "level")
    itself = (F.col("discharge_time") > F.col("admission_time")).cast("int")
    stays = clean.select("admission_id", itself.alias("itself"), F.col("admission_time").alias("at"))
    return stays.join(level, "at").select("admission_id", (F.col("level") - F.col("itself")).alias("stays_in_progress"))


def overlapping_stays(clean: DataFrame) -> DataFrame:
    """Stays that begin before the patient's previous stay has ended, with the time that both share."""
    before = F.struct("admission_id", "discharge_time")
    rows = with_previous(clean, ["patient_id"], ["admission_time", "admission_id"], before, "previous")
    end = F.col("previous.discharge_time")
    return rows.where(F.col("admission_time") < end).select(
        "patient_id",
        F.col("previous.admission_id").alias("previous_admission_id"),
        "admission_id",
        elapsed(end, "admission_time").alias("gap"),
        elapsed("admission_time", F.least(end, "discharge_time")).alias("overlap"),
    )
