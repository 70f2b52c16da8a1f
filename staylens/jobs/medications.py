"""Jobs on the medications given during stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.common import GIVEN_EVENTS_SQL, sources
from staylens.jobs.features import CLEAN_CTE
from staylens.plans import features, medications
from staylens.sources.tables import read_source

_GIVEN_CTE = (
    CLEAN_CTE
    + f""",
stays AS (
    SELECT DISTINCT admission_id, admission_time,
           CAST(round(trunc((epoch_us(discharge_time) - epoch_us(admission_time)) / 60000000.0) / 60.0, 4) AS DECIMAL(18,4)) AS duration_hours
    FROM clean
),
doses AS (
    SELECT DISTINCT admission_id, medication, emar_id, chart_time
    FROM emar
    WHERE medication IS NOT NULL AND event_txt IN ({GIVEN_EVENTS_SQL})
)"""
)

MEDICATION_COMBINATIONS_SQL = (
    "WITH "
    + _GIVEN_CTE
    + """,
taken AS (SELECT DISTINCT admission_id, medication FROM doses)
SELECT a.medication AS medication_a, b.medication AS medication_b, count(*) AS admissions, CAST(sum(s.duration_hours) AS DOUBLE) / count(*) AS mean_hours
FROM taken AS a
JOIN taken AS b ON b.admission_id = a.admission_id AND a.medication < b.medication
JOIN stays AS s ON s.admission_id = a.admission_id
GROUP BY ALL"""
)

MEDICATION_REGIMENS_SQL = (
    "WITH "
    + _GIVEN_CTE
    + """,
spaced AS (
    SELECT *, epoch_us(chart_time) - epoch_us(lag(chart_time) OVER (PARTITION BY admission_id, medication ORDER BY chart_time, emar_id)) AS gap
    FROM doses
)
SELECT d.admission_id, medication, count(*) AS doses,
       (epoch_us(min(chart_time)) - epoch_us(any_value(admission_time))) / 3.6e9 AS first_dose_hours,
       (epoch_us(max(chart_time)) - epoch_us(min(chart_time))) / 3.6e9 AS course_hours,
       max(gap) / 3.6e9 AS longest_gap_hours, any_value(duration_hours) AS duration_hours
FROM spaced AS d JOIN stays AS s ON s.admission_id = d.admission_id
GROUP BY d.admission_id, medication"""
)


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = features.clean_admissions(sources(spark, source_dir, "admission", "service"))
    return clean, read_source(spark, source_dir, "emar", used_only=False)


def medication_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which medications are given in the same stay, and how long such stays last."""
    return medications.medication_combinations(*_inputs(spark, source_dir))


def medication_regimens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each medication was given during each stay."""
    return medications.medication_regimens(*_inputs(spark, source_dir))
