"""Helpers for operators that work on Arrow batches inside Spark tasks."""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.skew import join_totals
from staylens.sources.checkpoints import ensure_checkpoints

#: Text bytes handled at once inside a task, unless a single document is longer.
SLICE_BYTES = 1 << 20


def columns(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under fixed names, whatever else the table holds."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))


def slices(batches, text: str = "text", limit: int = SLICE_BYTES):
    """Cuts record batches into runs of rows holding about `limit` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(string_buffer(batch.column(batch.schema.get_field_index(text)))[1])
        block = np.cumsum(sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each row in them; null rows are empty."""
    wide = pa.types.is_large_string(column.type)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def key_runs(batches, key: str):
    """Yields the rows of each value of an integer key from batches that are sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        if not len(keys):
            continue
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for start, end in zip(edges, edges[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows:
        yield rest


def pair_blocks(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deals the rows of each group so that every two of them meet under some `pair_key`.

    Groups of up to `block` rows stay together. Larger ones are cut into blocks by a hash of
    `member`, and each pair of blocks becomes a unit of at most about twice `block` rows, so no
    task has to hold a whole group. Groups of a single row are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.hash(member), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)),
    )
    return join_totals(rows, sizes, group, member).withColumn("pair_key", F.explode(pairs)).drop("n")


def stored(frame: DataFrame) -> DataFrame:
    """Writes the frame as Parquet to a new folder beside the checkpoints and reads it back."""
    ensure_checkpoints(frame)
    path = f"{frame.sparkSession.sparkContext.getCheckpointDir()}/{uuid.uuid4()}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
