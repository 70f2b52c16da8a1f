"""Jobs over measurements and procedures, and the three branch datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens import presets
from staylens.jobs.common import sources, sql_text_list, store_for
from staylens.jobs.features import BASE_CTE, BASE_TABLES
from staylens.operators import measurements
from staylens.plans import branches
from staylens.plans import features as feature_plan
from staylens.sources.tables import read_source

# ---------------------------------------------------------------- reference SQL

PLAIN_DECIMAL_SQL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _num(expr: str) -> str:
    """DuckDB: text read as decimal(18,4) after trimming, null unless a plain decimal number."""
    return f"CASE WHEN regexp_matches(trim({expr}), {PLAIN_DECIMAL_SQL}) THEN TRY_CAST(trim({expr}) AS DECIMAL(18,4)) END"


def _category(code: str) -> str:
    """DuckDB CASE for the procedure category of a code compared as text."""
    whens = " ".join(f"WHEN {code} BETWEEN '{lo}' AND '{hi}' THEN '{label}'" for label, lo, hi in presets.PROCEDURE_RANGES)
    return f"CASE {whens} ELSE '{presets.OTHER_PROCEDURE_CATEGORY}' END"


VITALS_BY_DATE_CTE = f"""
body_valid AS (
    SELECT patient_id, chartdate, result_name, result_value FROM vital
    WHERE result_name IN ({sql_text_list(presets.BODY_MEASURES)})
      AND result_value IS NOT NULL AND result_value <> '.'
),
vitals_by_date AS (
    SELECT patient_id, chartdate,
           max(result_value) FILTER (WHERE result_name = '{presets.BMI}') AS max_bmi,
           min(result_value) FILTER (WHERE result_name = '{presets.BMI}') AS min_bmi,
           max(result_value) FILTER (WHERE result_name = '{presets.WEIGHT}') AS weight,
           max(result_value) FILTER (WHERE result_name = '{presets.HEIGHT}') AS height
    FROM body_valid
    GROUP BY patient_id, chartdate
    HAVING count(DISTINCT result_name) = 3
),
body_numeric AS (
    SELECT patient_id, chartdate, result_name, {_num('result_value')} AS v FROM body_valid
),
vitals_by_date_numeric AS (
    SELECT n.patient_id, n.chartdate,
           max(v) FILTER (WHERE result_name = '{presets.BMI}') AS max_bmi,
           min(v) FILTER (WHERE result_name = '{presets.BMI}') AS min_bmi,
           max(v) FILTER (WHERE result_name = '{presets.WEIGHT}') AS weight,
           max(v) FILTER (WHERE result_name = '{presets.HEIGHT}') AS height
    FROM body_numeric AS n
    JOIN vitals_by_date AS d ON d.patient_id = n.patient_id AND d.chartdate = n.chartdate
    GROUP BY n.patient_id, n.chartdate
)"""

BLOOD_PRESSURE_CTE = f"""
bp_readings AS (
    SELECT patient_id, chartdate, seq_num, result_value,
           {_num("split_part(result_value, '/', 1)")} AS sbp,
           CASE WHEN contains(result_value, '/') THEN {_num("split_part(result_value, '/', 2)")} END AS dbp
    FROM vital
    WHERE result_name = '{presets.BLOOD_PRESSURE}' AND result_value IS NOT NULL AND result_value <> '.'
),
bp_by_date AS (
    SELECT patient_id, chartdate, max(sbp) AS sbp, max(dbp) AS dbp FROM bp_readings GROUP BY patient_id, chartdate
)"""

NEAR_STAY = """s.patient_id = p.patient_id
        AND p.chartdate >= s.admission_time - INTERVAL 2 DAY AND p.chartdate <= s.discharge_time"""

VITALS_BY_DATE_SQL = "WITH " + VITALS_BY_DATE_CTE + "\nSELECT * FROM vitals_by_date"

VITALS_BY_DATE_NUMERIC_SQL = "WITH " + VITALS_BY_DATE_CTE + "\nSELECT * FROM vitals_by_date_numeric"

BLOOD_PRESSURE_BY_DATE_SQL = "WITH " + BLOOD_PRESSURE_CTE + "\nSELECT * FROM bp_by_date"

BLOOD_PRESSURE_READINGS_SQL = "WITH " + BLOOD_PRESSURE_CTE + "\nSELECT * FROM bp_readings"

VITALS_STAY_MATCHES_SQL = (
    "WITH "
    + VITALS_BY_DATE_CTE
    + f"""
SELECT s.admission_id, s.patient_id, p.chartdate
FROM admission AS s JOIN vitals_by_date AS p ON {NEAR_STAY}"""
)

PRIMARY_PROCEDURE_CATEGORIES_SQL = f"""
SELECT admission_id, icd_code, {_category('icd_code')} AS procedure_category
FROM procedures_icd WHERE icd_version = '9' AND seq_num = '1'"""

PROCEDURE_CATEGORIES_BY_PREFIX_SQL = f"""
SELECT admission_id, icd_code,
       CASE WHEN length(icd_code) >= 2 THEN {_category('substr(icd_code, 1, 2)')}
            ELSE '{presets.OTHER_PROCEDURE_CATEGORY}' END AS procedure_category
FROM procedures_icd WHERE icd_version = '9' AND seq_num = '1'"""

MEASUREMENT_QUALITY_SQL = f"""
WITH marked AS (
    SELECT result_name,
           CASE WHEN result_value IS NULL THEN 'null'
                WHEN result_value = '.' THEN 'dot'
                WHEN contains(result_name, 'Blood Pressure') THEN
                    CASE WHEN len(string_split(result_value, '/')) = 2
                          AND regexp_matches(trim(string_split(result_value, '/')[1]), {PLAIN_DECIMAL_SQL})
                          AND regexp_matches(trim(string_split(result_value, '/')[2]), {PLAIN_DECIMAL_SQL})
                         THEN NULL ELSE 'unreadable' END
                WHEN regexp_matches(trim(result_value), {PLAIN_DECIMAL_SQL}) THEN NULL
                ELSE 'unreadable' END AS kind
    FROM vital
),
distinct_rows AS (
    SELECT result_name, count(*) AS n FROM (SELECT DISTINCT * FROM vital) GROUP BY result_name
)
SELECT m.result_name,
       count(*) AS rows,
       count(*) FILTER (WHERE kind = 'null') AS null_values,
       count(*) FILTER (WHERE kind = 'dot') AS dot_values,
       count(*) FILTER (WHERE kind = 'unreadable') AS unreadable_values,
       count(*) - any_value(d.n) AS repeated_rows
FROM marked AS m JOIN distinct_rows AS d ON d.result_name = m.result_name
GROUP BY m.result_name"""

BRANCH_CTE = (
    BASE_CTE
    + ","
    + VITALS_BY_DATE_CTE
    + ","
    + BLOOD_PRESSURE_CTE
    + f""",
vitals AS (
    SELECT s.*, p.chartdate,
           {_num('p.max_bmi')} AS max_bmi, {_num('p.min_bmi')} AS min_bmi,
           {_num('p.weight')} AS weight, {_num('p.height')} AS height
    FROM base AS s JOIN vitals_by_date AS p ON {NEAR_STAY}
),
bp AS (
    SELECT s.*, p.chartdate, p.sbp, p.dbp,
           CAST(round((p.sbp + 2 * p.dbp) / 3, 2) AS DECIMAL(18,2)) AS map
    FROM base AS s JOIN bp_by_date AS p ON {NEAR_STAY}
),
procedures AS (
    SELECT s.*, p.icd_code, {_category('p.icd_code')} AS procedure_category
    FROM base AS s JOIN procedures_icd AS p ON p.admission_id = s.admission_id
    WHERE p.icd_version = '9' AND p.seq_num = '1'
)"""
)

VITALS_DATASET_SQL = "WITH " + BRANCH_CTE + "\nSELECT * FROM vitals"

BLOOD_PRESSURE_DATASET_SQL = "WITH " + BRANCH_CTE + "\nSELECT * FROM bp"

PROCEDURES_DATASET_SQL = "WITH " + BRANCH_CTE + "\nSELECT * FROM procedures"


# ---------------------------------------------------------------- jobs


def _vital(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "vital", used_only=False)


def vitals_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body measurements pivoted per patient and date, compared as text."""
    return branches.vitals_by_date(_vital(spark, source_dir), compare="text")


def vitals_by_date_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body measurements pivoted per patient and date, compared as numbers."""
    vital = _vital(spark, source_dir)
    dates = branches.vitals_by_date(vital, compare="text").select("patient_id", "chartdate")
    numeric = branches.vitals_by_date(vital, compare="numeric")
    return numeric.join(dates, ["patient_id", "chartdate"], "left_semi")


def blood_pressure_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest systolic and diastolic pressure per patient and date."""
    return branches.blood_pressure_by_date(_vital(spark, source_dir))


def blood_pressure_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each blood-pressure reading split into systolic and diastolic numbers."""
    return branches.blood_pressure_readings(_vital(spark, source_dir))


def vitals_stay_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions interval-joined to complete measurement dates from two days before admission to discharge."""
    t = sources(spark, source_dir, "admission", "vital")
    spans = t["admission"].select("admission_id", "patient_id", "admission_time", "discharge_time")
    matched = branches.near_stay(spans, branches.vitals_by_date(t["vital"]))
    return matched.select("admission_id", "patient_id", "chartdate")


def primary_procedure_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary ICD-9 procedures with categories from whole-code text ranges."""
    return branches.procedure_categories(sources(spark, source_dir, "procedures_icd")["procedures_icd"], "text")


def procedure_categories_by_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary ICD-9 procedures with categories from the code's first two characters."""
    return branches.procedure_categories(sources(spark, source_dir, "procedures_icd")["procedures_icd"], "prefix")


def measurement_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per result name: nulls, placeholder dots, unreadable text and exact repeats."""
    return measurements.measurement_quality(_vital(spark, source_dir))


def _base(spark: SparkSession, source_dir: str, extra=("vital",)):
    t = sources(spark, source_dir, *BASE_TABLES, *extra)
    return t, feature_plan.base_dataset(t)


def vitals_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows joined to complete body-measurement dates near the stay; stores it as ``vitals``."""
    t, base = _base(spark, source_dir)
    return store_for(spark, source_dir).replace("vitals", branches.vitals_dataset(base, t["vital"]))


def blood_pressure_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows joined to blood-pressure dates near the stay; stores it as ``bp``."""
    t, base = _base(spark, source_dir)
    return store_for(spark, source_dir).replace("bp", branches.blood_pressure_dataset(base, t["vital"]))


def procedures_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows joined to primary ICD-9 procedures with their category; stores it as ``procedures``."""
    t, base = _base(spark, source_dir, extra=())
    return store_for(spark, source_dir).replace("procedures", branches.procedures_dataset(base, t["procedures_icd"]))
