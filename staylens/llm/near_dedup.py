"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

Mitzenmacher, Pagh and Pham (2014) fold MinHash samples into a bitmap in which every sample flips
one bit. The bits in which two bitmaps differ tell how many samples differ, and they do so most
precisely for the high similarities that matter here.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, key_runs, pair_blocks, slices, string_buffer
from staylens.llm.components import components
from staylens.llm.hashing import mix, ngram_hashes, word_hashes
from staylens.llm.skew import join_totals
from staylens.sources.checkpoints import durable

SAMPLES = 256
BANDS = 35
BAND_ROWS = 5
SKETCH_BITS = 1024
#: Documents that meet in one unit of comparison: by their sketches, and by their full sets.
SKETCH_BLOCK = 1024
SET_BLOCK = 256
#: Standard deviations of the estimate below the threshold at which a pair is still checked.
MARGIN = 6

_RANDOM = np.random.default_rng(7).integers(0, 1 << 63, (2, SAMPLES), dtype=np.uint64)
_FACTORS = _RANDOM[0] * np.uint64(2) + np.uint64(1)
_SALTS = _RANDOM[1]


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of word shingles are at least `percent` % alike.

    A document's set holds its distinct runs of `size` words, or all its words as one run where it
    has fewer. Two documents are linked where 100 * shared >= percent * united, and links are
    followed: the result has for each row of `docs` its id, n_shingles, component_id (the least id
    reachable from it) and kept (whether that is its own id).

    Documents with equal sets are one node. Nodes that share one of the bands are compared by their
    sketches, in blocks. What may reach the threshold forms clusters, in which the full sets are
    compared. A pair that is 80 % alike shares no band with a probability below 1e-6.

    Rows without words are linked with nothing. Rows without an id keep a null component_id and are
    kept. Repeated rows are kept or dropped alike.
    """
    docs = columns(docs, id_col, text_col)
    signed = durable(docs.mapInArrow(_signer(size), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node binary, bands array<long>, sketch binary"))
    known = signed.where("node is not null and doc_id is not null")
    nodes = durable(known.groupBy("node").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("s")).select("node", F.col("s.doc_id").alias("first_id"), "s.bands", "s.sketch"))

    banded = nodes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    shared = pair_blocks(banded, "bucket", "node", SKETCH_BLOCK).select("node", "pair_key")
    likely = _compared(shared.join(nodes.select("node", "sketch"), "node"), "sketch", _sketch_matches(percent))
    clusters = durable(components(likely))

    members = nodes.join(clusters, "node").select("first_id", "node", "root")
    sets = docs.join(members, docs["doc_id"] == members["first_id"]).select("node", "root", "text")
    sets = durable(sets.mapInArrow(_set_reader(size), "node binary, root binary, shingles binary"))
    groups = components(_set_links(sets, percent, SET_BLOCK))

    placed = nodes.select("node", "first_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    found = join_totals(placed, least, "root", "node").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
        .join(found, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def shingle_sets(batch: pa.RecordBatch, size: int):
    """The sorted distinct shingle hashes of each row's text."""
    data, bounds = string_buffer(batch.column(batch.schema.get_field_index("text")))
    words, _, counts = word_hashes(data, bounds)
    runs = ngram_hashes(words, size)
    for start, end in zip(counts, counts[1:]):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        else:
            yield ngram_hashes(words[start:end], end - start) if end > start else runs[:0]


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([mix(shingles ^ np.uint64(salt)).sum() for salt in (len(shingles), 0xA5A5)], np.uint64).tobytes()


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        np.minimum(least, np.multiply.outer(_FACTORS, part).min(1), out=least)
    return least


def _signer(size: int):
    def sign(batches):
        for batch in slices(batches):
            n, keys, bands, sketches = [], [], [], []
            for shingles in shingle_sets(batch, size):
                n.append(len(shingles))
                if not len(shingles):
                    keys.append(None), bands.append(None), sketches.append(None)
                    continue
                minima = mix(_minima(shingles) ^ _SALTS)
                keys.append(_set_key(shingles))
                rows = minima[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
                bands.append(ngram_rows(rows).view(np.int64))
                flips = np.bincount((minima % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(flips.astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "node", "bands", "sketch"],
            )

    return sign


def ngram_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of values."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = mix(total * np.uint64(3) + column)
    return total


def _set_reader(size: int):
    def read(batches):
        for batch in slices(batches):
            nodes, roots, sets = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for node, shingles in zip(nodes, shingle_sets(batch, size)):
                # an id that stands for several texts brings along rows of other nodes
                sets.append(shingles.tobytes() if _set_key(shingles) == node else None)
            kept = [i for i, x in enumerate(sets) if x is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for i in kept], pa.binary()) for x in (nodes, roots, sets)], ["node", "root", "shingles"])

    return read


def _set_links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Edges (a, b) that connect the nodes of each cluster (root) whose full sets are alike.

    A cluster of up to `block` nodes is compared at once. A larger one is cut into blocks, and first
    only the nodes within each block are compared, then one node of each group that this left. Most
    near-copies are connected by then. What is outside the largest group is at last compared with
    all nodes of the cluster, so no link is missed, and the nodes of the largest group are not
    compared with each other again.
    """
    nodes = sets.select("root", "node")

    def compared(keys: DataFrame) -> DataFrame:
        return durable(_compared(keys.select("node", "pair_key").join(sets.select("node", "shingles"), "node"), "shingles", _set_matches(percent)))

    sizes = nodes.groupBy("root").agg(F.count("*").alias("n")).where("n > 1")
    sized = durable(join_totals(nodes, sizes, "root", "node"))
    own = F.pmod(F.hash("node"), F.ceil(F.col("n") / block).cast("int"))
    links = compared(sized.withColumn("pair_key", F.xxhash64("root", own)))
    large = sized.where(F.col("n") > block).select("root", "node")
    if large.isEmpty():
        return links

    # within a block, every node but the first of its group has a link to that first one
    heads = large.join(links.select(F.col("a").alias("node")), "node", "left_anti")
    links = links.union(compared(pair_blocks(heads, "root", "node", block)))

    groups = components(links).withColumnRenamed("root", "group")
    grouped = durable(large.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    of_group = grouped.groupBy("root", "group").agg(F.count("*").alias("held"))
    largest = of_group.groupBy("root").agg(F.max(F.struct("held", "group")).alias("most"), F.sum("held").alias("n")).where("n > most.held")
    # blocks of the largest group come first, then those of the rest, which meet all blocks
    main = F.ceil(F.col("most.held") / block).cast("int")
    rest = F.ceil((F.col("n") - F.col("most.held")) / block).cast("int")
    inside = F.col("group") == F.col("most.group")
    own = F.when(inside, F.pmod(F.hash("node"), main)).otherwise(main + F.pmod(F.hash("node"), rest))
    others = F.sequence(F.when(inside, main).otherwise(0), main + rest - 1)
    keys = F.transform(others, lambda other: F.xxhash64("root", F.least(own, other), F.greatest(own, other)))
    return links.union(compared(join_totals(grouped, largest, "root", "node").withColumn("pair_key", F.explode(keys))))


def _compared(rows: DataFrame, value: str, matches) -> DataFrame:
    """Edges (a, b) that connect what `matches` finds alike among the rows of each pair_key."""

    def compare(batches):
        for run in key_runs(batches, "pair_key"):
            nodes = run.column("node").to_pylist()
            label = np.arange(len(nodes))
            for i, alike in matches(run.column(value).to_pylist()):
                own = np.unique(label[[i, *alike]])
                if len(own) > 1:
                    label[np.isin(label, own)] = own[0]
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in x], pa.binary()) for x in (moved, label[moved])], ["a", "b"])

    dealt = rows.select("pair_key", "node", value).repartition("pair_key").sortWithinPartitions("pair_key")
    return dealt.mapInArrow(compare, "a binary, b binary")


def _sketch_matches(percent: int):
    share = percent / 100
    differing = SAMPLES * (1 - share) + MARGIN * np.sqrt(SAMPLES * share * (1 - share))
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS)) + 3

    def matches(sketches):
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
        for i in range(len(bits) - 1):
            apart = np.bitwise_count(bits[i] ^ bits[i + 1 :]).sum(1)
            found = np.flatnonzero(apart <= most)
            if len(found):
                yield i, found + i + 1

    return matches


def _set_matches(percent: int):
    def matches(blobs):
        sets = [np.frombuffer(x, np.uint64) for x in blobs]
        sizes = np.array([len(x) for x in sets])
        shared = _overlaps(sets)
        for i in range(len(sets) - 1):
            both = shared[i, i + 1 :]
            found = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1 :] - both))
            if len(found):
                yield i, found + i + 1

    return matches


def _overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each two sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = times > 1
    place = np.cumsum(common) - 1
    used = common[column]
    row, column = row[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        shared += (held @ held.T).astype(np.int64)
    return shared
