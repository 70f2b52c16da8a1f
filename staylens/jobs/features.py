"""Jobs that clean admissions and build the admission features and base dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.time import elapsed, whole_seconds, zero_interval
from staylens.jobs.common import GIVEN_EVENTS_SQL, sources, sql_text_list, store_for
from staylens.operators import cleaning
from staylens.operators.profiling import lookup_rows, preview
from staylens.plans import features as plan

FEATURE_TABLES = ("admission", "patient", "service", "diagnoses_icd", "procedures_icd", "emar")
BASE_TABLES = FEATURE_TABLES + ("drg_code",)

# ---------------------------------------------------------------- reference SQL
# Building blocks of the reference queries, as DuckDB common table expressions.

CLEAN_CTE = """
service_summary AS (
    SELECT admission_id, count(*) AS service_rows, count(previous_service) AS rows_with_previous
    FROM service
    GROUP BY admission_id
),
classified AS (
    SELECT a.*, coalesce(s.service_rows, 0) AS service_rows,
           CASE WHEN a.discharge_time < a.admission_time THEN 'negative_stay'
                WHEN coalesce(s.service_rows, 0) = 0 THEN 'no_service'
                WHEN s.service_rows = 1 AND s.rows_with_previous = 1 THEN 'service_error'
           END AS reason
    FROM admission AS a
    LEFT JOIN service_summary AS s ON s.admission_id = a.admission_id
),
clean AS (
    SELECT patient_id, admission_id, admission_time, discharge_time, admission_type, admission_location,
           insurance, primary_language, marital_status, race
    FROM classified
    WHERE reason IS NULL
)"""

FEATURES_CTE = (
    CLEAN_CTE
    + """,
readmission AS (
    SELECT *,
           epoch_us(admission_time)
             - epoch_us(lag(discharge_time) OVER (PARTITION BY patient_id ORDER BY admission_time, admission_id)) AS gap_us
    FROM clean
),
procedure_counts AS (
    SELECT admission_id, count(*) AS n FROM procedures_icd GROUP BY admission_id
),
diagnosis_counts AS (
    SELECT admission_id, count(*) AS n FROM diagnoses_icd GROUP BY admission_id
),
medication_events AS (
    SELECT admission_id,
           count(*) AS ordered,
           count(*) FILTER (WHERE event_txt IN ("""
    + GIVEN_EVENTS_SQL
    + """)) AS given,
           CAST(sum(epoch_us(chart_time) - epoch_us(scheduletime)) AS BIGINT) AS delay_us,
           CAST(sum(CASE WHEN storetime > chart_time THEN epoch_us(storetime) - epoch_us(chart_time) END) AS BIGINT)
             AS positive_lag_us,
           CAST(sum(epoch_us(storetime) - epoch_us(chart_time)) AS BIGINT) AS lag_us
    FROM emar
    WHERE admission_id IS NOT NULL
    GROUP BY admission_id
),
first_services AS (
    SELECT admission_id, current_service AS first_service FROM service WHERE previous_service IS NULL
),
features AS (
    SELECT r.patient_id, r.admission_id, r.admission_time, r.discharge_time, r.admission_type,
           r.admission_location, r.insurance, r.primary_language, r.marital_status, r.race,
           coalesce(pc.n, 0) AS procedure_count,
           coalesce(dc.n, 0) AS diagnoses_count,
           f.first_service,
           coalesce(m.ordered, 0) AS medications_ordered,
           coalesce(m.given, 0) AS medications_given,
           CAST(CASE WHEN r.gap_us < 30 * 86400000000 THEN 1 ELSE 0 END AS INTEGER) AS readmission_status,
           r.discharge_time - r.admission_time AS duration,
           p.age, p.gender,
           CAST(round(trunc((epoch_us(r.discharge_time) - epoch_us(r.admission_time)) / 60000000.0) / 60.0, 4)
                AS DECIMAL(18,4)) AS duration_hours
    FROM readmission AS r
    JOIN patient AS p ON p.patient_id = r.patient_id
    JOIN first_services AS f ON f.admission_id = r.admission_id
    LEFT JOIN procedure_counts AS pc ON pc.admission_id = r.admission_id
    LEFT JOIN diagnosis_counts AS dc ON dc.admission_id = r.admission_id
    LEFT JOIN medication_events AS m ON m.admission_id = r.admission_id
)"""
)

DRG_CTE = """
drg_ranked AS (
    SELECT admission_id, drg_severity, drg_mortality,
           count(*) OVER (PARTITION BY admission_id) AS drg_rows,
           row_number() OVER (
               PARTITION BY admission_id
               ORDER BY (drg_severity IS NOT NULL AND drg_mortality IS NOT NULL) DESC,
                        drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST) AS rn
    FROM drg_code
    WHERE admission_id IS NOT NULL
),
drg_choice AS (
    SELECT admission_id, drg_severity, drg_mortality, drg_rows FROM drg_ranked WHERE rn = 1
)"""

BASE_SELECT = """
    SELECT f.*,
           {severity} AS drg_severity,
           {mortality} AS drg_mortality,
           to_microseconds(coalesce(m.delay_us, 0)) AS medication_delays,
           to_microseconds(coalesce(m.positive_lag_us, 0)) AS medication_duration,
           CAST(coalesce(m.delay_us, 0) AS DOUBLE) / 3600000000.0 AS medication_delays_hours,
           CAST(coalesce(m.positive_lag_us, 0) AS DOUBLE) / 3600000000.0 AS medication_duration_hours
    FROM features AS f
    {drg_join} drg_choice AS d ON d.admission_id = f.admission_id
    LEFT JOIN medication_events AS m ON m.admission_id = f.admission_id
    {where}"""

BASE_CTE = (
    FEATURES_CTE
    + ","
    + DRG_CTE
    + """,
base AS ("""
    + BASE_SELECT.format(
        severity="coalesce(d.drg_severity, 0)", mortality="coalesce(d.drg_mortality, 0)", drg_join="LEFT JOIN", where=""
    )
    + "\n)"
)

CLEAN_ADMISSIONS_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

CLEANING_AUDIT_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT admission_id, patient_id, reason,
       CAST(trunc((epoch_us(discharge_time) - epoch_us(admission_time)) / 1000000.0) AS BIGINT) AS stay_seconds,
       CAST(service_rows AS BIGINT) AS service_rows
FROM classified
WHERE reason IS NOT NULL"""
)

STAY_DURATIONS_SQL = """
SELECT admission_id,
       discharge_time - admission_time AS duration,
       CAST(round(trunc((epoch_us(discharge_time) - epoch_us(admission_time)) / 60000000.0) / 60.0, 4)
            AS DECIMAL(18,4)) AS duration_hours
FROM admission"""

READMISSION_FLAGS_SQL = (
    "WITH "
    + FEATURES_CTE
    + """
SELECT admission_id, patient_id, to_microseconds(gap_us) AS gap,
       CAST(CASE WHEN gap_us < 30 * 86400000000 THEN 1 ELSE 0 END AS INTEGER) AS readmission_status
FROM readmission"""
)

FIRST_SERVICES_SQL = """
SELECT admission_id, current_service AS first_service FROM service WHERE previous_service IS NULL"""

PROCEDURE_DIAGNOSIS_COUNTS_SQL = """
SELECT a.admission_id,
       (SELECT count(*) FROM procedures_icd AS p WHERE p.admission_id = a.admission_id) AS procedure_count,
       (SELECT count(*) FROM diagnoses_icd AS d WHERE d.admission_id = a.admission_id) AS diagnoses_count
FROM admission AS a"""

MEDICATION_COUNTS_SQL = (
    "WITH "
    + FEATURES_CTE
    + """
SELECT a.admission_id, coalesce(m.ordered, 0) AS medications_ordered, coalesce(m.given, 0) AS medications_given
FROM admission AS a LEFT JOIN medication_events AS m ON m.admission_id = a.admission_id"""
)

MEDICATION_TIMING_SQL = (
    "WITH "
    + FEATURES_CTE
    + """
SELECT a.admission_id,
       to_microseconds(coalesce(m.delay_us, 0)) AS medication_delays,
       to_microseconds(coalesce(m.positive_lag_us, 0)) AS medication_duration,
       CAST(coalesce(m.delay_us, 0) AS DOUBLE) / 3600000000.0 AS medication_delays_hours,
       CAST(coalesce(m.positive_lag_us, 0) AS DOUBLE) / 3600000000.0 AS medication_duration_hours
FROM admission AS a LEFT JOIN medication_events AS m ON m.admission_id = a.admission_id"""
)

TOTAL_MEDICATION_DELAY_SQL = (
    "WITH "
    + FEATURES_CTE
    + """
SELECT m.admission_id, to_microseconds(m.delay_us) AS delays,
       CAST(trunc(m.delay_us / 1000000.0) AS BIGINT) AS delay_seconds
FROM medication_events AS m
WHERE m.admission_id IN (SELECT admission_id FROM admission)"""
)

NEGATIVE_DURATION_AUDIT_SQL = (
    "WITH "
    + FEATURES_CTE
    + """
SELECT m.admission_id, to_microseconds(m.lag_us) AS total,
       CAST(trunc(m.lag_us / 1000000.0) AS BIGINT) AS total_seconds
FROM medication_events AS m
WHERE m.admission_id IN (SELECT admission_id FROM admission) AND m.lag_us < 0"""
)

DRG_SCORES_SQL = "WITH " + DRG_CTE + "\nSELECT admission_id, drg_severity, drg_mortality, drg_rows FROM drg_choice"

SERVICE_ERROR_ADMISSIONS_SQL = """
SELECT admission_id, max(previous_service) AS previous_service, max(current_service) AS current_service
FROM service
GROUP BY admission_id
HAVING count(*) = 1 AND count(previous_service) = 1"""

ADMISSION_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

BASE_DATASET_SQL = "WITH " + BASE_CTE + "\nSELECT * FROM base"

BASE_DATASET_DROP_MISSING_DRG_SQL = (
    "WITH "
    + FEATURES_CTE
    + ","
    + DRG_CTE
    + """,
base AS ("""
    + BASE_SELECT.format(
        severity="d.drg_severity",
        mortality="d.drg_mortality",
        drg_join="JOIN",
        where="WHERE d.drg_severity IS NOT NULL AND d.drg_mortality IS NOT NULL",
    )
    + """
)
SELECT * FROM base"""
)

FEATURE_PREVIEW_SQL = (
    "WITH " + FEATURES_CTE + "\nSELECT * FROM features ORDER BY patient_id, admission_id, first_service LIMIT 5"
)

# The inspected admission is the least admission id that repeats in base.
FEATURE_LOOKUP_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT * FROM base
WHERE admission_id = (
    SELECT min(admission_id) FROM (SELECT admission_id FROM base GROUP BY admission_id HAVING count(*) > 1))"""
)

UNCOMMON_LANGUAGES_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT DISTINCT primary_language FROM base
WHERE primary_language IS NOT NULL AND primary_language NOT IN ("""
    + sql_text_list(presets.COMMON_LANGUAGES)
    + ")"
)


# ---------------------------------------------------------------- jobs


def clean_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions that survive the three cleaning rules; stores the cleaned admission table."""
    t = sources(spark, source_dir, "admission", "service")
    return store_for(spark, source_dir).replace("clean_admissions", plan.clean_admissions(t))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every admission the cleaning rules remove, with the first rule that removes it."""
    t = sources(spark, source_dir, "admission", "service")
    c = cleaning.classify_admissions(t["admission"], t["service"]).filter(F.col("reason").isNotNull())
    return c.select(
        "admission_id",
        "patient_id",
        "reason",
        whole_seconds(elapsed("admission_time", "discharge_time")).alias("stay_seconds"),
        "service_rows",
    )


def stay_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each admission's stay as an interval and as hours with seconds discarded."""
    return plan.stay_durations(sources(spark, source_dir, "admission")["admission"])


def readmission_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned admissions flagged when they start under 30 days after the previous discharge."""
    t = sources(spark, source_dir, "admission", "service")
    return plan.readmissions(plan.clean_admissions(t)).select("admission_id", "patient_id", "gap", "readmission_status")


def first_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """First service of each admission, from service rows with no previous service."""
    return cleaning.first_service(sources(spark, source_dir, "service")["service"])


def procedure_diagnosis_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded procedures and diagnoses per admission, zero when there are none."""
    from staylens.operators.aggregates import attach_counts, count_children

    t = sources(spark, source_dir, "admission", "procedures_icd", "diagnoses_icd")
    counts = count_children(t["procedures_icd"], "admission_id", "procedure_count").join(
        count_children(t["diagnoses_icd"], "admission_id", "diagnoses_count"), "admission_id", "full"
    )
    return attach_counts(t["admission"].select("admission_id"), counts, "admission_id", ["procedure_count", "diagnoses_count"])


def medication_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medication events ordered and given per admission, zero without events."""
    from staylens.operators.aggregates import attach_counts

    t = sources(spark, source_dir, "admission", "emar")
    meds = plan.medication_activity(t).select("admission_id", "medications_ordered", "medications_given")
    return attach_counts(t["admission"].select("admission_id"), meds, "admission_id", ["medications_ordered", "medications_given"])


def medication_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medication delay and positive charting-to-storage time per admission, as intervals and hours."""
    t = sources(spark, source_dir, "admission", "emar")
    return plan.timing_per_admission(t["admission"], plan.medication_activity(t))


def total_medication_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed total delay against schedule for each admission that has medication events."""
    t = sources(spark, source_dir, "admission", "emar")
    a = plan.medication_activity(t).join(t["admission"].select("admission_id"), "admission_id", "left_semi")
    return a.select("admission_id", F.col("delays"), whole_seconds("delays").alias("delay_seconds"))


def negative_duration_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions whose summed store-minus-chart time is negative; nothing is removed."""
    t = sources(spark, source_dir, "admission", "emar")
    a = plan.medication_activity(t).join(t["admission"].select("admission_id"), "admission_id", "left_semi")
    neg = a.filter(F.col("store_lag") < zero_interval())
    return neg.select("admission_id", F.col("store_lag").alias("total"), whole_seconds("store_lag").alias("total_seconds"))


def drg_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """One DRG severity and mortality pair per admission from its DRG rows."""
    return plan.drg_scores(sources(spark, source_dir, "drg_code")["drg_code"])


def service_error_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions whose only service row already names a previous service."""
    return cleaning.service_errors(sources(spark, source_dir, "service")["service"])


def admission_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-admission feature table (flagship job); stores it as ``features``."""
    t = sources(spark, source_dir, *FEATURE_TABLES)
    return store_for(spark, source_dir).replace("features", plan.admission_features(t))


def base_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission features plus DRG scores and medication timing; stores it as ``base``."""
    t = sources(spark, source_dir, *BASE_TABLES)
    return store_for(spark, source_dir).replace("base", plan.base_dataset(t))


def base_dataset_drop_missing_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base dataset with admissions lacking complete DRG scores removed instead of zero-filled."""
    t = sources(spark, source_dir, *BASE_TABLES)
    return plan.base_dataset(t, missing_drg="drop")


def feature_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five admission feature rows in patient order."""
    t = sources(spark, source_dir, *FEATURE_TABLES)
    return preview(plan.admission_features(t), ["patient_id", "admission_id", "first_service"], 5)


def repeated_admission(base: DataFrame):
    """The least admission id that has more than one base row, or None."""
    rows = base.groupBy("admission_id").count().filter("count > 1").agg(F.min("admission_id")).collect()
    return rows[0][0] if rows else None


def feature_lookup(spark: SparkSession, source_dir: str, admission_id: str | None = None) -> DataFrame:
    """All base rows of one admission; by default the least repeated admission id."""
    t = sources(spark, source_dir, *BASE_TABLES)
    base = store_for(spark, source_dir).replace("base_lookup", plan.base_dataset(t))
    key = admission_id if admission_id is not None else repeated_admission(base)
    return lookup_rows(base, "admission_id", key)


def uncommon_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages in the base dataset other than the five common ones."""
    from staylens.operators.encoding import levels_except

    t = sources(spark, source_dir, *BASE_TABLES)
    return levels_except(plan.base_dataset(t), "primary_language", presets.COMMON_LANGUAGES)


MEDICATION_EVENT_PROFILE_SQL = f"""
SELECT event_txt, count(*) AS rows, count(DISTINCT admission_id) AS admissions,
       coalesce(event_txt IN ({GIVEN_EVENTS_SQL}), false) AS given
FROM emar GROUP BY event_txt"""

READMISSION_SUMMARY_SQL = (
    "WITH "
    + FEATURES_CTE
    + """
SELECT admission_type, count(*) AS admissions,
       count(*) FILTER (WHERE gap_us < 30 * 86400000000) AS readmissions,
       CAST(count(*) FILTER (WHERE gap_us < 30 * 86400000000) AS DOUBLE) / count(*) AS readmission_rate
FROM readmission GROUP BY admission_type"""
)


def medication_event_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct medication event text with its rows, admissions and whether it counts as given.

    Shows the off-list spellings (other case, trailing spaces, over-long
    text) that the exact-text rule leaves out of the given counts.
    """
    emar = sources(spark, source_dir, "emar")["emar"]
    given = F.coalesce(F.col("event_txt").isin(list(presets.GIVEN_EVENTS)), F.lit(False))
    return emar.groupBy("event_txt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("admission_id").alias("admissions")
    ).withColumn("given", given)


def readmission_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readmissions of cleaned admissions by admission type, as counts and a rate."""
    t = sources(spark, source_dir, "admission", "service")
    flags = plan.readmissions(plan.clean_admissions(t))
    return flags.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("readmission_status").cast("bigint").alias("readmissions"),
        (F.sum("readmission_status") / F.count(F.lit(1))).cast("double").alias("readmission_rate"),
    )
