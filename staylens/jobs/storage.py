"""Jobs that load, validate, store and export tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.common import store_for
from staylens.jobs.preparation import materialize_datasets
from staylens.plans import build
from staylens.sources.schemas import PRIMARY_KEYS, TABLES, length_limits
from staylens.sources.export import export_csv, read_exported
from staylens.sources.store import TableStore
from staylens.sources.tables import read_inferred_csv


def _constraint_sql() -> str:
    parts = []
    for t in TABLES:
        key = PRIMARY_KEYS.get(t)
        if key:
            parts.append(
                f"SELECT '{t}' AS table_name, '{key}' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS \"limit\", "
                f"count(*) - count({key}) AS violations FROM {t}"
            )
            parts.append(
                f"SELECT '{t}', '{key}', 'unique', CAST(NULL AS INTEGER), count(*) - count(DISTINCT {key}) FROM {t}"
            )
        for c, n in length_limits(t).items():
            parts.append(f"SELECT '{t}', '{c}', 'max_length', CAST({n} AS INTEGER), count(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

LOAD_SOURCE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in (
        ("admission", 10),
        ("patient", 3),
        ("service", 4),
        ("diagnoses_icd", 2),
        ("procedures_icd", 5),
        ("emar", 6),
        ("drg_code", 4),
        ("vital", 4),
    )
)

EXPORTS = ("base", "vitals", "bp", "procedures")


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and length-limit violations of the raw tables, one row per declared rule."""
    return build.constraint_violations(spark, source_dir)


def load_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw tables under their declared schemas, validate them and store the used columns."""
    store = TableStore.for_sources(spark, source_dir, namespace="sources")
    key = f"load|{source_dir}"
    run = store.start_run(key)
    out = build.load_source_tables(spark, source_dir, store, run_id=run)
    store.finish_run(run, key)
    return out


def build_feature_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole feature build, resuming an interrupted run; one row per stored table."""
    return build.build_feature_tables(spark, source_dir)


def _export_store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_sources(spark, source_dir, namespace="exports")


def export_feature_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four feature datasets as CSV folders with a header; one row per dataset written."""
    datasets = materialize_datasets(spark, source_dir)
    store = _export_store(spark, source_dir)
    rows = []
    for name in EXPORTS:
        df = datasets[name]
        export_csv(df, store, name)
        back = read_exported(store, name)
        rows.append((name, back.count(), len(back.columns)))
    return spark.createDataFrame(rows, "dataset string, rows_written bigint, columns_written int")


def read_exported_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported CSV folders as typed rows for analysis; columns that a dataset lacks are null."""
    store = _export_store(spark, source_dir)
    if not all(store.has(n) for n in EXPORTS):
        export_feature_csv(spark, source_dir)
    datasets = materialize_datasets(spark, source_dir)
    rows = [read_exported(store, n, datasets[n].schema).select(F.lit(n).alias("dataset"), "*") for n in EXPORTS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the exported CSV folders back with inferred types: one row per (dataset, column)."""
    store = _export_store(spark, source_dir)
    if not all(store.has(n) for n in EXPORTS):
        export_feature_csv(spark, source_dir)
    parts = []
    for name in EXPORTS:
        row = store.current(name)
        df = read_inferred_csv(spark, row["path"]).persist()
        n = df.count()
        fields = [(name, i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)]
        parts.extend(fields)
        df.unpersist()
    out = spark.createDataFrame(parts, "dataset string, position int, column_name string, inferred_type string, rows bigint")
    return out.orderBy("dataset", "position").select("dataset", "position", "column_name", "inferred_type", F.col("rows"))
