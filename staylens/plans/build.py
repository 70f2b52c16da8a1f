"""The restartable build of all derived tables.

Steps run in order and each stores its table in the build's run. A run is
identified by the source folder and a fingerprint of this package's code;
starting the build again after a stop resumes the unfinished run and skips
the steps already committed, so their tables are not changed. Every step
reads its inputs from stored tables of the same run, so a resumed build
gives the same tables as an uninterrupted one. Once a run has finished, the
next start begins a new run, which replaces the tables.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.profiling import check_constraints, column_profile, union_all
from staylens.plans import branches
from staylens.plans import features as feature_plan
from staylens.sources.schemas import PRIMARY_KEYS, TABLES, USED_COLUMNS, length_limits
from staylens.sources.store import TableStore
from staylens.sources.tables import read_source

DERIVED = ("features", "base", "vitals", "bp", "procedures")


def code_fingerprint() -> str:
    """A hash of this package's source files, so code changes start a new run; the build uses no text operators."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.md5()
    for p in sorted(p for p in root.rglob("*.py") if p.relative_to(root).parts[0] != "llm"):
        h.update(p.relative_to(root).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and length-limit violations of every raw table, one row per rule."""
    parts = []
    for t in TABLES:
        raw = read_source(spark, source_dir, t, used_only=False)
        parts.append(check_constraints(raw, t, PRIMARY_KEYS.get(t), length_limits(t)))
    return union_all(parts)


def store_sources(spark: SparkSession, source_dir: str, store: TableStore, run_id: str | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Store the used columns of the eight raw tables, skipping those that the run has stored already."""
    for t in TABLES:
        name = f"source_{t}"
        if not store.has(name, run_id):
            store.write(name, read_source(spark, source_dir, t, used_only=True, fmt=fmt), run_id=run_id)
    return {t: store.read(f"source_{t}", run_id=run_id) for t in TABLES}


def load_source_tables(spark: SparkSession, source_dir: str, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Read, validate and store the eight raw tables; one row per table with rows read and columns kept."""
    if not store.has("constraint_violations", run_id):
        store.write("constraint_violations", constraint_violations(spark, source_dir), run_id=run_id)
    rows = [(t, df.count(), len(df.columns)) for t, df in store_sources(spark, source_dir, store, run_id).items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def load_csv_tables(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Read the eight raw tables from CSV files, store them and describe every stored column."""
    key = f"csv|{source_dir}"
    run = store.start_run(key)
    tables = store_sources(spark, source_dir, store, run, fmt="csv")
    store.finish_run(run, key)
    return union_all([column_profile(df, t) for t, df in tables.items()])


def stored_sources(store: TableStore, run_id: str | None = None) -> dict[str, DataFrame]:
    return {t: store.read(f"source_{t}", run_id=run_id).select(*USED_COLUMNS[t]) for t in TABLES}


def build_key(source_dir: str) -> str:
    return f"{source_dir}|{code_fingerprint()}"


def build_store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_sources(spark, source_dir, namespace="build")


def published_build(spark: SparkSession, source_dir: str) -> tuple[TableStore, str]:
    """The store and run id of the newest finished build for this source folder and code.

    Runs the build first when none has finished. Downstream jobs read these
    published tables instead of recomputing them. Changed source data has a
    store of its own and so is built anew.
    """
    store = build_store(spark, source_dir)
    run = store.finished_run(build_key(source_dir))
    if run is None:
        build_feature_tables(spark, source_dir, store)
        run = store.finished_run(build_key(source_dir))
    return store, run


def build_feature_tables(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run cleaning and all feature jobs in order, storing each table; resumes after a stop."""
    store = store or build_store(spark, source_dir)
    key = build_key(source_dir)
    run = store.start_run(key)
    load_source_tables(spark, source_dir, store, run)
    src = stored_sources(store, run)

    def step(name: str, make):
        if not store.has(name, run):
            store.write(name, make(), run_id=run)
        return store.read(name, run_id=run)

    step("clean_admissions", lambda: feature_plan.clean_admissions(src))
    features = step("features", lambda: feature_plan.admission_features(src))
    base = step("base", lambda: feature_plan.base_dataset(src, features=features))
    step("vitals", lambda: branches.vitals_dataset(base, src["vital"]))
    step("bp", lambda: branches.blood_pressure_dataset(base, src["vital"]))
    step("procedures", lambda: branches.procedures_dataset(base, src["procedures_icd"]))
    store.finish_run(run, key)
    rows = []
    for name in DERIVED:
        df = store.read(name, run_id=run)
        rows.append((name, df.count(), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")
