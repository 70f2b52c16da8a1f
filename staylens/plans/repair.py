"""Bringing stored feature tables up to date after more rows have arrived.

Late medication events change two counts of stored rows. Late stays also add rows, and change those
of the same patients. Either way each table is replaced by a new version, so a job that is stopped
and started again ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.operators import aggregates, joins
from staylens.operators.profiling import union_all
from staylens.plans import branches
from staylens.plans import features as feature_plan
from staylens.sources.store import TableStore

COUNT_COLUMNS = ("medications_ordered", "medications_given")
REPAIRED_TABLES = ("features", "base", "vitals", "bp", "procedures")


def medication_recount(admission: DataFrame, emar: DataFrame) -> DataFrame:
    """Ordered and given counts for every admission id in admission (0 without events)."""
    activity = aggregates.medication_activity(emar, presets.GIVEN_EVENTS).select("admission_id", *COUNT_COLUMNS)
    ids = admission.select("admission_id").distinct()
    return aggregates.attach_counts(ids, activity, "admission_id", COUNT_COLUMNS)


def refresh_medication_counts(stored: DataFrame, admission: DataFrame, emar: DataFrame) -> DataFrame:
    """Replace the stored counts by recounts where the admission exists; other rows keep theirs.

    Rows are neither added nor removed, and applying it twice equals once.
    """
    return joins.refresh_columns(stored, medication_recount(admission, emar), "admission_id", COUNT_COLUMNS)


def refresh_stored_tables(
    store: TableStore, admission: DataFrame, emar: DataFrame, names: Iterable[str] = REPAIRED_TABLES
) -> dict[str, DataFrame]:
    """Repair each stored table that has the count columns, writing a new version of it."""
    recount = medication_recount(admission, emar)
    out = {}
    for name in names:
        if not store.has(name):
            continue
        table = store.read(name)
        if not all(c in table.columns for c in COUNT_COLUMNS):
            continue
        fixed = joins.refresh_columns(table, recount, "admission_id", COUNT_COLUMNS)
        out[name] = store.replace(name, fixed.select(*table.columns))
    return out


def count_changes(store: TableStore, recount: DataFrame, names: Iterable[str] = REPAIRED_TABLES) -> DataFrame:
    """What a repair with ``recount`` changes: rows, changed rows and the sums of both counts per stored table.

    Only the id and the counts of the stored tables are read.
    """
    parts = []
    for name in names:
        stored = store.read(name).select("admission_id", *COUNT_COLUMNS)
        fixed = joins.refresh_columns(stored.select("*", *[F.col(c).alias(f"was_{c}") for c in COUNT_COLUMNS]), recount, "admission_id", COUNT_COLUMNS)
        same = F.lit(True)
        for c in COUNT_COLUMNS:
            same &= F.col(c).eqNullSafe(F.col(f"was_{c}"))
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS]
        parts.append(fixed.agg(F.count("*").alias("row_count"), F.count_if(~same).alias("changed_rows"), *sums).select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def repair_stored_tables(store: TableStore, admission: DataFrame, emar: DataFrame) -> DataFrame:
    """Repair the medication counts of all stored feature tables and report what changed.

    The recount is stored first, so the medication events are read once for all tables.
    """
    recount = store.replace("medication_recount", medication_recount(admission, emar))
    changes = store.replace("repair_report", count_changes(store, recount))
    for name in REPAIRED_TABLES:
        table = store.read(name)
        store.write(name, joins.refresh_columns(table, recount, "admission_id", COUNT_COLUMNS).select(*table.columns))
    return changes


def feature_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five feature tables of the given raw tables."""
    features = feature_plan.admission_features(tables)
    base = feature_plan.base_dataset(tables)
    return {
        "features": features,
        "base": base,
        "vitals": branches.vitals_dataset(base, tables["vital"]),
        "bp": branches.blood_pressure_dataset(base, tables["vital"]),
        "procedures": branches.procedures_dataset(base, tables["procedures_icd"]),
    }


def update_feature_tables(store: TableStore, tables: Mapping[str, DataFrame], arrived: DataFrame) -> DataFrame:
    """Add the stays in ``arrived`` to the stored feature tables and report what changed.

    ``tables`` are the complete raw tables. A stay can change rows of the same patient only, so the
    features of patients with new stays are worked out again and replace theirs; all other rows are
    kept as stored. Returns rows, new admissions and changed admissions for each table.
    """
    patients = store.replace("updated_patients", arrived.select("patient_id").distinct())
    stays = store.replace("updated_stays", tables["admission"].join(patients, "patient_id", "left_semi").select("admission_id").distinct())
    keys = {"admission": (patients, "patient_id"), "patient": (patients, "patient_id"), "vital": (patients, "patient_id")}
    theirs = {t: df.join(*keys.get(t, (stays, "admission_id")), "left_semi") for t, df in tables.items()}
    parts = []
    for name, fresh in feature_tables(theirs).items():
        stored, fresh = store.read(name), store.replace(f"updated_{name}", fresh)
        changes = store.replace(f"changes_{name}", _compared(stored.join(patients, "patient_id", "left_semi"), fresh))
        whole = store.replace(name, stored.join(patients, "patient_id", "left_anti").unionByName(fresh))
        parts.append(changes.select(F.lit(name).alias("table_name"), F.lit(whole.count()).alias("row_count"), "*"))
    return union_all(parts)


def _compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: admissions that only ``after`` has, and those whose rows, repeats included, differ."""

    def digests(rows: DataFrame, name: str) -> DataFrame:
        whole = F.xxhash64(*[F.col(c) for c in after.columns], *[F.col(c).isNull() for c in after.columns]).cast("decimal(38,0)")
        return rows.groupBy("admission_id").agg(F.struct(F.count("*"), F.sum(whole)).alias(name))

    both = digests(before, "old").join(digests(after, "new"), "admission_id", "full")
    return both.agg(F.count_if(F.col("old").isNull()).alias("new_admissions"), F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed_admissions"))


def zero_counts(df: DataFrame) -> DataFrame:
    """The table with both medication counts set to 0."""
    return df.withColumns({c: F.lit(0).cast("bigint") for c in COUNT_COLUMNS})
