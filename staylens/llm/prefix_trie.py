"""The trie of all conversations: which beginnings they share, and what sharing them saves."""

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.ordered import running_total
from staylens.sources.checkpoints import durable

#: Turns of one conversation that a task holds at once, as a power of two.
STRETCH_BITS = 10
NAME, PARENT = ["name_a", "name_b"], ["parent_a", "parent_b"]


def prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", order: Sequence[str] = ("turn",), item_cols: Sequence[str] = ("role", "text"), size: Column | None = None
) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns`, the empty one included.

    The trie is built by van Emde Boas' recursion: sequences are cut at half depth, what stands
    above a cut gets a name, and the trie above and the forests below are cut in the same way, all
    at once. Then the totals of the forests are grafted onto the trie, cut by cut. The passes grow
    with the logarithm of the longest conversation.

    Turns are equal if their `item_cols` are, nulls counting as empty text. `order` sorts the turns
    of a conversation, nulls first; turns that it leaves tied go by the start of their `item_cols`.
    `size` is what a turn costs, by default the bytes of its text. `members` may name more
    conversations, which have no turns. Rows without an id are left out, repeated rows are turns of
    their own, and without conversations there is no trie.

    Returns for each node conv_id, its smallest member, and depth, which together tell it from
    others; parent_conv_id, null for the root; n_convs, n_children and n_leaves, the childless nodes
    in its subtree; saved_size, what its subtree saves if shared turns are kept once; and
    ends_sha256 of the ids that end there, ascending and comma-joined. No conversation, node or
    group of copies has to fit into one task.
    """
    named = durable(_named(_numbered(turns, id_col, order, item_cols, size), members or turns, id_col))
    nodes = named.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("size").alias("size"), *(F.min(c).alias(c) for c in PARENT))
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NAME))).agg(F.count("*").alias("n_children"))
    nodes = durable(nodes.join(children, NAME, "left").fillna(0, ["n_children"]))
    parents = nodes.select(*(F.col(n).alias(p) for p, n in zip(PARENT, NAME)), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_grafted(named, nodes), NAME).join(_ends(named), NAME, "left").join(parents, PARENT, "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_size", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def _numbered(turns: DataFrame, id_col: str, order: Sequence[str], item_cols: Sequence[str], size: Column | None) -> DataFrame:
    """The turns' depths from 1 on, with two hashes of each and its size; texts go no further than this."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in item_cols]
    items = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"),
        F.struct(*order, *(F.left(text, F.lit(64)).alias(f"start_{i}") for i, text in enumerate(texts))).alias("order"),
        *(F.xxhash64(F.lit(salt), *texts).alias(name) for salt, name in enumerate(("item_a", "item_b"))),
        F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long").alias("size"),
    )
    return running_total(items, ["conv_id"], ["order", "item_a", "item_b"], F.lit(1), "depth").drop("order")


def _named(turns: DataFrame, members: DataFrame, id_col: str) -> DataFrame:
    """Names for each turn's beginning, itself included, and for the one above it; depth 0 is the root's.

    A beginning's name is the exclusive or of its turns' hashes, which depend on their depths. So
    that of a cut is the name above the sequence with the hash of the upper half, whatever the cuts.
    """
    height = int(turns.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]).bit_length()
    salted = [F.xxhash64("depth", *pair).alias(name) for pair, name in ((("item_a", "item_b"), NAME[0]), (("item_b", "item_a"), NAME[1]))]
    roots = members.select(F.col(id_col).alias("conv_id")).where("conv_id is not null").distinct()
    roots = roots.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "size", *NAME)))
    rows = turns.select("conv_id", F.col("depth").cast("long").alias("depth"), "size", *salted).unionByName(roots)
    above = _beyond(rows, NAME, height, F.bit_xor, Column.bitwiseXOR, upward=False)
    return above.select("conv_id", "depth", "size", *(F.col(n).bitwiseXOR(F.col(f"{n}_beyond")).alias(n) for n in NAME), *(F.col(f"{n}_beyond").alias(p) for n, p in zip(NAME, PARENT)))


def _grafted(named: DataFrame, nodes: DataFrame) -> DataFrame:
    """The totals over each node's subtree.

    Each node's own share stands in the row of its smallest member. Grafting adds to every row what
    its conversation holds below; a node's total is then the sum over its members.
    """
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_size"))
    shares = named.select("conv_id", "depth", *NAME).join(own, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_size"])
    height = int(nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]).bit_length()
    below = _beyond(shares, ["n_leaves", "saved_size"], height, F.sum, Column.__add__, upward=True)
    return below.groupBy(*NAME).agg(*(F.sum(F.col(c) + F.col(f"{c}_beyond")).alias(c) for c in ("n_leaves", "saved_size")))


def _beyond(rows: DataFrame, columns: Sequence[str], height: int, total: Callable, add: Callable, upward: bool) -> DataFrame:
    """Adds `<column>_beyond`: the total over the rows above in the same conversation, or below if `upward`.

    At each level of the recursion the sequences are cut in half, and one half gets the other's
    total. Stretches of 2**STRETCH_BITS rows are worked out within tasks; the sequence of the
    stretches' totals, if there are several, is cut in the same way.
    """
    rows = rows.withColumn("stretch", F.shiftright("depth", STRETCH_BITS)).repartition("conv_id", "stretch")
    rows = rows.withColumns({f"{c}_beyond": F.lit(0).cast("long") for c in columns})
    for level in range(min(height, STRETCH_BITS)):
        lower = F.col("depth").bitwiseAND(1 << level) != 0
        gives = lower if upward else ~lower
        both = Window.partitionBy("conv_id", "stretch", F.shiftright("depth", level + 1))
        held = {c: F.coalesce(total(F.when(gives, F.col(c))).over(both), F.lit(0)) for c in columns}
        rows = rows.withColumns({f"{c}_beyond": F.when(gives, F.col(f"{c}_beyond")).otherwise(add(F.col(f"{c}_beyond"), held[c])) for c in columns})
    if height > STRETCH_BITS:
        stretches = rows.groupBy("conv_id", F.col("stretch").alias("depth")).agg(*(total(c).alias(c) for c in columns))
        outer = _beyond(stretches, columns, height - STRETCH_BITS, total, add, upward)
        outer = outer.select("conv_id", F.col("depth").alias("stretch"), *(F.col(f"{c}_beyond").alias(f"{c}_outer") for c in columns))
        rows = rows.join(outer, ["conv_id", "stretch"])
        rows = rows.withColumns({f"{c}_beyond": add(F.col(f"{c}_beyond"), F.col(f"{c}_outer")) for c in columns}).drop(*(f"{c}_outer" for c in columns))
    return rows.drop("stretch")


def _ends(named: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node that has any.

    The ids are sorted over range partitions and joined there, so that of a node with very many only
    a few long texts are left for the task that digests them one after another.
    """
    last = named.groupBy("conv_id").agg(F.max_by(F.struct(*NAME), "depth").alias("at")).select("at.*", "conv_id")
    key = [*NAME, "conv_id"]
    kind = last.schema["conv_id"].dataType.simpleString()
    joined = last.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(_join_ids, f"name_a long, name_b long, conv_id {kind}, ids string")
    return joined.repartition(*NAME).sortWithinPartitions(*key).mapInArrow(_digest_ids, "name_a long, name_b long, ends_sha256 string")


def _join_ids(batches):
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in range(2))
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else []
        ids = [str(i) for i in batch.column(2).to_pylist()]
        texts = [",".join(ids[start:end]) for start, end in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(starts, pa.int64())).columns, pa.array(texts, pa.string())], ["name_a", "name_b", "conv_id", "ids"])


def _digest_ids(batches):
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"name_a": pa.int64(), "name_b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))
