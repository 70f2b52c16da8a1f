"""Jobs on stays that are under way at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.common import sources
from staylens.jobs.features import CLEAN_CTE
from staylens.plans import features, occupancy

ADMISSION_CONGESTION_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT a.admission_id, count(b.admission_id) AS stays_in_progress
FROM (SELECT *, row_number() OVER () AS n FROM clean) AS a
LEFT JOIN (SELECT *, row_number() OVER () AS n FROM clean) AS b
    ON b.admission_time <= a.admission_time AND b.discharge_time > a.admission_time AND b.admission_id <> a.admission_id
GROUP BY a.n, a.admission_id"""
)

OVERLAPPING_STAYS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """,
ordered AS (
    SELECT *, lag(admission_id) OVER w AS previous_admission_id, lag(discharge_time) OVER w AS previous_end
    FROM clean WINDOW w AS (PARTITION BY patient_id ORDER BY admission_time, admission_id)
)
SELECT patient_id, previous_admission_id, admission_id,
       to_microseconds(epoch_us(admission_time) - epoch_us(previous_end)) AS gap,
       to_microseconds(epoch_us(least(previous_end, discharge_time)) - epoch_us(admission_time)) AS overlap
FROM ordered WHERE admission_time < previous_end"""
)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.clean_admissions(sources(spark, source_dir, "admission", "service"))


def admission_congestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many other stays are under way when each stay begins."""
    return occupancy.admission_congestion(_clean(spark, source_dir))


def overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive stays of one patient that overlap, and by how much."""
    return occupancy.overlapping_stays(_clean(spark, source_dir))
