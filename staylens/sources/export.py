"""Handing tables to analysis as CSV, and materialising intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staylens.sources.store import TableStore
from staylens.sources.tables import CSV_READ, CSV_WRITE

def export_csv(df: DataFrame, store: TableStore, name: str) -> str:
    """Write a table as a new CSV folder version with a header line; returns the folder."""
    return store.write(name, df, fmt="csv", options=CSV_WRITE)


def read_exported(store: TableStore, name: str, schema: StructType | None = None) -> DataFrame:
    """The newest exported CSV folder of a table, read back under a schema or as text columns."""
    return store.read(name, options=CSV_READ, schema=schema)
