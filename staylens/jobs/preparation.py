"""Jobs that prepare the four datasets for modelling and profile them.

The four datasets are computed once per job from the raw tables and
written to the table store, which cuts the lineage: every profile,
encoding and outlier report below reads the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.categories import group_by_keyword, keep_levels, remap_levels
from staylens.jobs.common import sources, sql_text_list, store_for
from staylens.jobs.features import BASE_TABLES
from staylens.jobs.measurements import BRANCH_CTE
from staylens.operators import dedupe, encoding, profiling
from staylens.plans import branches, build, preparation
from staylens.plans import features as feature_plan

DATASET_COLUMNS = {
    "base": feature_plan.BASE_COLUMNS,
    "vitals": branches.VITALS_COLUMNS,
    "bp": branches.BP_COLUMNS,
    "procedures": branches.PROCEDURES_COLUMNS,
}


# ---------------------------------------------------------------- reference SQL


def _case_keyword(col: str) -> str:
    whens = " ".join(f"WHEN contains({col}, '{k}') THEN '{label}'" for k, label in presets.RACE_KEYWORDS)
    return f"CASE WHEN {col} IS NULL THEN NULL {whens} ELSE '{presets.RACE_DEFAULT}' END"


def _case_language(col: str) -> str:
    return f"CASE WHEN {col} IN ({sql_text_list(presets.COMMON_LANGUAGES)}) THEN {col} WHEN {col} IS NOT NULL THEN '{presets.LANGUAGE_DEFAULT}' END"


def _case_remap(col: str, groups) -> str:
    whens = " ".join(f"WHEN {col} IN ({sql_text_list(members)}) THEN '{label}'" for label, members in groups.items())
    return f"CASE {whens} ELSE {col} END"


GROUPED_SQL = {
    "race": _case_keyword("race"),
    "primary_language": _case_language("primary_language"),
    **{c: _case_remap(c, g) for c, g in presets.CATEGORY_GROUPS.items()},
}


def _prep_cte(name: str) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in preparation.order_columns(name))
    replace = ", ".join(f"{expr} AS {c}" for c, expr in GROUPED_SQL.items())
    return f"""
{name}_first AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY {order}) AS _rn FROM {name})
    WHERE _rn = 1
),
{name}_complete AS (SELECT * FROM {name}_first WHERE COLUMNS(*) IS NOT NULL),
{name}_prepared AS (SELECT * REPLACE ({replace}) FROM {name}_complete)"""


def _numeric(name: str) -> list[str]:
    return [c for c in presets.NUMERIC_COLUMNS if c in DATASET_COLUMNS[name]]


def _values_cte(name: str) -> str:
    cols = _numeric(name)
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""
{name}_values AS (
    SELECT '{name}' AS dataset, admission_id, column_name, value
    FROM (SELECT admission_id, {casts} FROM {name}_prepared) AS src
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(cols)}))
)"""


def _range_condition() -> str:
    parts = [f"(column_name = '{c}' AND NOT value BETWEEN {lo} AND {hi})" for c, (lo, hi) in presets.RANGE_BOUNDS.items()]
    return " OR ".join(parts)


_SPLIT_CASE = " ".join(
    f"WHEN dataset = '{n}' THEN CASE WHEN u < {tr!r} THEN 'train' WHEN u < {tr + te!r} THEN 'test' ELSE 'unused' END"
    for n, (tr, te) in presets.SPLIT_SHARES.items()
)


def _md5_uniform(parts: str) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', {parts})), 1, 8)) AS BIGINT) / 4294967296.0"


PREP_CTE = (
    BRANCH_CTE
    + ","
    + ",".join(_prep_cte(n) for n in presets.DATASETS)
    + f""",
vocab_levels AS (
    SELECT DISTINCT column_name, level
    FROM (SELECT {", ".join(presets.ENCODED_COLUMNS)} FROM procedures_prepared) AS src
    UNPIVOT (level FOR column_name IN ({", ".join(presets.ENCODED_COLUMNS)}))
),
vocabulary AS (
    SELECT column_name, level, CAST(position AS INTEGER) AS position, column_name || '_' || level AS indicator
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY column_name
            ORDER BY CASE WHEN column_name IN ({sql_text_list(presets.INTEGER_LEVEL_COLUMNS)})
                          THEN TRY_CAST(level AS BIGINT) END NULLS LAST, level) AS position
        FROM vocab_levels)
    WHERE position >= 2
),"""
    + ",".join(_values_cte(n) for n in presets.DATASETS)
    + f""",
all_values AS ({" UNION ALL ".join(f"SELECT * FROM {n}_values" for n in presets.DATASETS)}),
value_stats AS (
    SELECT dataset, column_name, avg(value) AS mean, stddev_pop(value) AS std
    FROM all_values GROUP BY dataset, column_name
),
zscores AS (
    SELECT v.dataset, v.admission_id, v.column_name, v.value,
           CASE WHEN s.std = 0 OR s.std IS NULL THEN NULL ELSE (v.value - s.mean) / s.std END AS z
    FROM all_values AS v JOIN value_stats AS s ON s.dataset = v.dataset AND s.column_name = v.column_name
),
z_flags AS (
    SELECT * FROM zscores
    WHERE column_name IN ({sql_text_list(presets.Z_RULE_COLUMNS)}) AND abs(round(z, 9)) > {presets.Z_THRESHOLD}
),
range_flags AS (
    SELECT dataset, admission_id, column_name, value FROM all_values WHERE {_range_condition()}
),
flags AS (
    SELECT dataset, admission_id, column_name FROM z_flags
    UNION SELECT dataset, admission_id, column_name FROM range_flags
),
outlier_rows AS (
    SELECT dataset, admission_id, CAST(count(DISTINCT column_name) AS INTEGER) AS flags
    FROM flags GROUP BY dataset, admission_id
),
labelled AS ({" UNION ALL ".join(f"SELECT '{n}' AS dataset, admission_id, CAST(duration_hours AS DOUBLE) AS duration_hours FROM {n}_prepared" for n in presets.DATASETS)}),
kept AS (
    SELECT * FROM labelled AS l
    WHERE NOT EXISTS (SELECT 1 FROM outlier_rows AS o WHERE o.dataset = l.dataset AND o.admission_id = l.admission_id)
),
split AS (
    SELECT dataset, admission_id, CASE {_SPLIT_CASE} END AS split
    FROM (SELECT *, {_md5_uniform("'" + str(presets.SEED) + "', 'split', dataset, admission_id")} AS u FROM kept)
)"""
)

ZSCORES_SQL = "WITH " + PREP_CTE + "\nSELECT dataset, admission_id, column_name, z FROM zscores"
Z_OUTLIER_FLAGS_SQL = "WITH " + PREP_CTE + "\nSELECT dataset, admission_id, column_name, z FROM z_flags"
RANGE_OUTLIER_FLAGS_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM range_flags"
OUTLIER_ROWS_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM outlier_rows"
REMOVE_OUTLIERS_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM kept"

OUTLIER_SUMMARY_SQL = (
    "WITH "
    + PREP_CTE
    + """
SELECT v.dataset, v.column_name,
       EXISTS (SELECT 1 FROM flags AS f
               WHERE f.dataset = v.dataset AND f.admission_id = v.admission_id AND f.column_name = v.column_name)
         AS is_outlier,
       count(v.value) AS n, min(v.value) AS min, max(v.value) AS max,
       round_even(avg(v.value), 2) AS mean, round_even(stddev_samp(v.value), 2) AS std
FROM all_values AS v
WHERE v.value IS NOT NULL
GROUP BY ALL"""
)

ZSCORE_HISTOGRAM_SQL = (
    "WITH "
    + PREP_CTE
    + """,
inlier_z AS (
    SELECT z.* FROM zscores AS z
    WHERE z.z IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM flags AS f
        WHERE f.dataset = z.dataset AND f.admission_id = z.admission_id AND f.column_name = z.column_name)
),
z_range AS (
    SELECT dataset, column_name, min(z) AS lo, max(z) AS hi, min(value) AS vlo, max(value) AS vhi
    FROM inlier_z GROUP BY dataset, column_name
),
binned AS (
    SELECT i.dataset, i.column_name,
           CASE WHEN r.vhi = r.vlo THEN 1
                ELSE least(CAST(floor(10.0 * (i.value - r.vlo) / (r.vhi - r.vlo)) AS BIGINT) + 1, 10) END AS bin
    FROM inlier_z AS i JOIN z_range AS r ON r.dataset = i.dataset AND r.column_name = i.column_name
),
counts AS (SELECT dataset, column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r.dataset, r.column_name, CAST(b.bin AS INTEGER) AS bin,
       r.lo + (b.bin - 1) * ((r.hi - r.lo) / 10.0) AS lower,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + b.bin * ((r.hi - r.lo) / 10.0) END AS upper,
       coalesce(c.n, 0) AS n
FROM z_range AS r
CROSS JOIN range(1, 11) AS b(bin)
LEFT JOIN counts AS c ON c.dataset = r.dataset AND c.column_name = r.column_name AND c.bin = b.bin"""
)

OUTLIER_ROW_COUNTS_SQL = (
    "WITH "
    + PREP_CTE
    + """
SELECT l.dataset, count(*) AS rows, count(o.admission_id) AS removed, count(*) - count(o.admission_id) AS kept
FROM labelled AS l LEFT JOIN outlier_rows AS o ON o.dataset = l.dataset AND o.admission_id = l.admission_id
GROUP BY l.dataset"""
)

TRAIN_TEST_SPLIT_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM split"

ASSIGN_FOLDS_SQL = (
    "WITH "
    + PREP_CTE
    + f"""
SELECT admission_id, CAST(floor({_md5_uniform("'" + str(presets.SEED) + "', 'fold', admission_id")} * {presets.FOLDS}) AS INTEGER) AS fold
FROM split WHERE dataset = 'base' AND split = 'train'"""
)

DEDUPE_KEEP_FIRST_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM base_first"
COMPLETE_ROWS_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM base_complete"
GROUPED_BASE_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM base_prepared"

DUPLICATE_ROWS_SQL = (
    "WITH "
    + PREP_CTE
    + """
SELECT admission_id, first_service, CAST(rn AS INTEGER) AS rank FROM (
    SELECT admission_id, first_service, row_number() OVER (PARTITION BY admission_id ORDER BY first_service) AS rn
    FROM base)
WHERE rn >= 2"""
)

DUPLICATE_KEY_COUNTS_SQL = (
    "WITH "
    + PREP_CTE
    + "\n"
    + " UNION ALL ".join(
        f"""SELECT '{n}' AS dataset, count(*) AS rows, count(DISTINCT admission_id) AS distinct_admissions,
       count(*) - count(DISTINCT admission_id) AS duplicate_rows, count(*) > count(DISTINCT admission_id) AS has_duplicates
FROM {n}"""
        for n in presets.DATASETS
    )
)

NULL_COUNTS_SQL = (
    "WITH "
    + PREP_CTE
    + "\n"
    + " UNION ALL ".join(
        f"SELECT '{n}' AS dataset, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM {n}_first"
        for n in presets.DATASETS
        for c in DATASET_COLUMNS[n]
    )
)

TABLE_SHAPES_SQL = (
    "WITH "
    + PREP_CTE
    + "\n"
    + " UNION ALL ".join(
        f"""SELECT '{n}' AS dataset, count(*) AS rows, {len(DATASET_COLUMNS[n])} AS columns,
       CAST({len(DATASET_COLUMNS[n])} - {len([c for c in presets.ENCODED_COLUMNS if c in DATASET_COLUMNS[n]])}
            + (SELECT count(*) FROM vocabulary WHERE column_name IN
                ({sql_text_list([c for c in presets.ENCODED_COLUMNS if c in DATASET_COLUMNS[n]])})) AS INTEGER) AS encoded_columns
FROM {n}"""
        for n in presets.DATASETS
    )
)

DISTINCT_LEVELS_SQL = (
    "WITH "
    + PREP_CTE
    + f"""
SELECT DISTINCT column_name, level
FROM (SELECT {", ".join(presets.CATEGORICAL_COLUMNS)} FROM base_complete) AS src
UNPIVOT (level FOR column_name IN ({", ".join(presets.CATEGORICAL_COLUMNS)}))"""
)

LEVEL_FREQUENCIES_SQL = (
    "WITH "
    + PREP_CTE
    + f"""
SELECT column_name, level, count(*) AS n
FROM (SELECT {", ".join(presets.CATEGORICAL_COLUMNS)} FROM base_prepared) AS src
UNPIVOT (level FOR column_name IN ({", ".join(presets.CATEGORICAL_COLUMNS)}))
GROUP BY column_name, level"""
)

RACE_GROUPS_SQL = f"SELECT DISTINCT race, {_case_keyword('race')} AS race_group FROM admission WHERE race IS NOT NULL"

LANGUAGE_GROUPS_SQL = f"""
SELECT DISTINCT primary_language, {_case_language('primary_language')} AS language_group
FROM admission WHERE primary_language IS NOT NULL"""

CATEGORY_REGROUPING_SQL = (
    "WITH "
    + PREP_CTE
    + "\n"
    + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, {c} AS level, {GROUPED_SQL[c]} AS grouped FROM base WHERE {c} IS NOT NULL"
        for c in presets.CATEGORY_GROUPS
    )
)

ONE_HOT_VOCABULARY_SQL = "WITH " + PREP_CTE + "\nSELECT * FROM vocabulary"

_BASE_ENCODED = [c for c in presets.ENCODED_COLUMNS if c in feature_plan.BASE_COLUMNS]

ONE_HOT_INDICATORS_SQL = (
    "WITH "
    + PREP_CTE
    + f""",
base_long AS (
    SELECT admission_id, column_name, value
    FROM (SELECT admission_id, {", ".join(_BASE_ENCODED)} FROM base_prepared) AS src
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_BASE_ENCODED)}))
)
SELECT b.admission_id, v.indicator, CASE WHEN b.value = v.level THEN 1.0 ELSE 0.0 END AS value
FROM base_long AS b JOIN vocabulary AS v ON v.column_name = b.column_name"""
)

DROP_RARE_INDICATORS_SQL = (
    ONE_HOT_INDICATORS_SQL + f"\nWHERE v.indicator NOT IN ({sql_text_list(presets.RARE_INDICATORS)})"
)


def _feature_sql(name: str) -> str:
    cols = DATASET_COLUMNS[name]
    encoded = [c for c in presets.ENCODED_COLUMNS if c in cols]
    plain = [c for c in cols if c not in presets.NON_FEATURE_COLUMNS and c not in encoded]
    values = ", ".join(f"('{c}')" for c in plain)
    return f"""SELECT '{name}' AS dataset, f AS feature FROM (VALUES {values}) AS t(f)
UNION ALL SELECT '{name}', indicator FROM vocabulary
    WHERE column_name IN ({sql_text_list(encoded)}) AND indicator NOT IN ({sql_text_list(presets.RARE_INDICATORS)})"""


FEATURE_COLUMNS_SQL = (
    "WITH "
    + PREP_CTE
    + f""",
features_all AS ({" UNION ALL ".join(_feature_sql(n) for n in presets.DATASETS)})
SELECT dataset, feature, CAST(row_number() OVER (PARTITION BY dataset ORDER BY feature) AS INTEGER) AS position
FROM features_all"""
)


# ---------------------------------------------------------------- jobs


def materialize_datasets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four datasets as published by the newest finished build (built first if there is none)."""
    store, run = build.published_build(spark, source_dir)
    return {n: store.read(n, run_id=run) for n in presets.DATASETS}


def _base(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_datasets(spark, source_dir)["base"]


def _prepared(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Prepared rows of the four datasets, stored once per published build."""
    store, run = build.published_build(spark, source_dir)
    out = {}
    for n in presets.DATASETS:
        name = f"prepared_{n}"
        if not store.has(name, run):
            store.write(name, preparation.prepare(store.read(n, run_id=run), n), run_id=run)
        out[n] = store.read(name, run_id=run)
    return out


def _flags(prepared: dict[str, DataFrame]):
    z = preparation.zscores(prepared)
    return z, preparation.outlier_flags(z, prepared)


def race_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct race values with their keyword group."""
    a = sources(spark, source_dir, "admission")["admission"]
    races = a.select("race").filter(F.col("race").isNotNull()).distinct()
    return races.select("race", group_by_keyword("race", presets.RACE_KEYWORDS, presets.RACE_DEFAULT).alias("race_group"))


def language_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct languages with the five common ones kept and the rest folded into Other."""
    a = sources(spark, source_dir, "admission")["admission"]
    langs = a.select("primary_language").filter(F.col("primary_language").isNotNull()).distinct()
    return langs.select(
        "primary_language", keep_levels("primary_language", presets.COMMON_LANGUAGES, presets.LANGUAGE_DEFAULT).alias("language_group")
    )


def category_regrouping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct first service, admission type and location values with their groups."""
    base = _base(spark, source_dir)
    levels = profiling.distinct_levels(base, list(presets.CATEGORY_GROUPS))
    out = None
    for c, groups in presets.CATEGORY_GROUPS.items():
        cond = F.col("column_name") == c
        out = F.when(cond, remap_levels("level", groups)) if out is None else out.when(cond, remap_levels("level", groups))
    return levels.select("column_name", "level", out.alias("grouped"))


def dedupe_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first base row per admission, ordered by first service."""
    return preparation.first_rows(_base(spark, source_dir), "base")


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second and later base rows of each repeated admission, ranked by first service."""
    return dedupe.duplicate_rows(_base(spark, source_dir), "admission_id", "first_service")


def complete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-duplicated base rows with no missing value."""
    return preparation.complete_rows(_base(spark, source_dir), "base")


def grouped_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete base rows with race, language and category groupings applied."""
    return preparation.prepare(_base(spark, source_dir), "base")


def distinct_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of each categorical column of the complete base rows."""
    return profiling.distinct_levels(complete_rows(spark, source_dir), presets.CATEGORICAL_COLUMNS)


def level_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level counts of each categorical column after grouping, most common first."""
    counts = profiling.value_counts(grouped_base(spark, source_dir), presets.CATEGORICAL_COLUMNS)
    return counts.orderBy(F.desc("n"), "column_name", "level")


def duplicate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated admission ids per dataset."""
    return profiling.duplicate_count(materialize_datasets(spark, source_dir), "admission_id")


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of each de-duplicated dataset."""
    ds = materialize_datasets(spark, source_dir)
    return profiling.union_all([profiling.null_counts(preparation.first_rows(df, n), n) for n, df in ds.items()])


def one_hot_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted levels of the nine categorical columns, fitted on prepared procedures rows, first level dropped."""
    return preparation.vocabulary(_prepared(spark, source_dir))


def _vocab(prepared) -> list[tuple[str, str, str]]:
    return encoding.collect_vocabulary(preparation.vocabulary(prepared))


def prepared_features(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """admission_id, label and the features array of every prepared row, outliers included."""
    prepared = _prepared(spark, source_dir)
    return preparation.feature_rows(prepared[dataset], _vocab(prepared))


def stay_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of stay hours for each dataset after outlier removal."""
    rows = remove_outliers(spark, source_dir)
    return profiling.quantiles(rows, "dataset", presets.LABEL, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def one_hot_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grouped base rows encoded as 0/1 indicators, in long form."""
    prepared = _prepared(spark, source_dir)
    return encoding.indicators_long(prepared["base"], "admission_id", preparation.vocabulary(prepared), presets.ENCODED_COLUMNS)


def drop_rare_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base indicators without the two hand-picked rare ones."""
    prepared = _prepared(spark, source_dir)
    vocab = preparation.vocabulary(prepared)
    return encoding.indicators_long(prepared["base"], "admission_id", vocab, presets.ENCODED_COLUMNS, skip=presets.RARE_INDICATORS)


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of the four datasets, before and after one-hot encoding."""
    ds = materialize_datasets(spark, source_dir)
    per_column = dict(preparation.vocabulary(preparation.prepare_all(ds)).groupBy("column_name").count().collect())
    widths = {}
    for n, df in ds.items():
        encoded = [c for c in presets.ENCODED_COLUMNS if c in df.columns]
        widths[n] = len(df.columns) - len(encoded) + sum(per_column.get(c, 0) for c in encoded)
    return profiling.table_shapes(ds, widths)


def feature_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model feature names of each dataset, numbered in binary order."""
    prepared = _prepared(spark, source_dir)
    return preparation.feature_columns(prepared, preparation.vocabulary(prepared))


def zscores(spark: SparkSession, source_dir: str) -> DataFrame:
    """z-scores of every numeric column of every prepared dataset."""
    return preparation.zscores(_prepared(spark, source_dir)).drop("value")


def z_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values more than three standard deviations from the mean, for the z-rule columns."""
    return preparation.z_outlier_flags(preparation.zscores(_prepared(spark, source_dir))).drop("value")


def range_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body-measure and blood-pressure values outside their plausible bounds."""
    return preparation.range_outlier_flags(_prepared(spark, source_dir))


def outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared rows flagged by any rule, with the number of flagged columns."""
    prepared = _prepared(spark, source_dir)
    return preparation.outlier_rows(_flags(prepared)[1])


def remove_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared rows without outliers, with their label."""
    prepared = _prepared(spark, source_dir)
    return preparation.remove_outliers(prepared, preparation.outlier_rows(_flags(prepared)[1]))


def outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, extremes, mean and sample deviation of inliers and outliers per column."""
    prepared = _prepared(spark, source_dir)
    return preparation.outlier_summary(prepared, _flags(prepared)[1])


def zscore_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-width bins of inlier z-scores per dataset and column."""
    prepared = _prepared(spark, source_dir)
    z, flags = _flags(prepared)
    return preparation.zscore_histogram(z, flags)


def outlier_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after outlier removal per dataset."""
    prepared = _prepared(spark, source_dir)
    return preparation.outlier_row_counts(prepared, preparation.outlier_rows(_flags(prepared)[1]))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable train/test/unused assignment of the outlier-free rows."""
    return preparation.split(remove_outliers(spark, source_dir))


def assign_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three repeatable cross-validation folds over the base training rows."""
    return preparation.folds(train_test_split(spark, source_dir))


def model_ready_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Per dataset, the numeric model table: admission_id, label and sorted features."""
    prepared = _prepared(spark, source_dir)
    store = store_for(spark, source_dir)
    rows = store.replace("outlier_rows", preparation.outlier_rows(_flags(prepared)[1]))
    vocab = _vocab(prepared)
    return {n: store.replace(f"model_ready_{n}", preparation.model_table(df, vocab, rows, n)) for n, df in prepared.items()}


def model_ready_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four cleaned numeric tables, stored, returned as (dataset, admission_id, label, features array)."""
    tables = model_ready_tables(spark, source_dir)
    return profiling.union_all([df.select(F.lit(n).alias("dataset"), "admission_id", "label", "features") for n, df in tables.items()])


def modelling_data(spark: SparkSession, source_dir: str) -> dict:
    """Stored model tables, their feature names and the stored train/test/unused split."""
    prepared = _prepared(spark, source_dir)
    store = store_for(spark, source_dir)
    rows = store.replace("outlier_rows", preparation.outlier_rows(_flags(prepared)[1]))
    vocab = _vocab(prepared)
    tables = {n: store.replace(f"model_ready_{n}", preparation.model_table(df, vocab, rows, n)) for n, df in prepared.items()}
    names = {n: preparation.feature_names(df, vocab) for n, df in prepared.items()}
    split = store.replace("split", preparation.split(preparation.remove_outliers(prepared, rows)))
    return {"tables": tables, "names": names, "split": split}
