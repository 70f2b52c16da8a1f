"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.skew import join_totals
from staylens.sources.checkpoints import durable


#: Edges read by one task; few edges aren't dealt over many tasks, which would write many small files.
TASK_EDGES = 100_000


def components(edges: DataFrame) -> DataFrame:
    """Finds for each node of `edges` (a, b) the least node it is connected with: node, root.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every node hands its
    neighbours its least neighbour, until all edges point at a root. Neighbours are only joined and
    reduced with min, never gathered, and those of a node with very many are dealt over many tasks.
    """
    current = durable(_oriented(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    state = _state(current)
    while True:
        tasks = 1 + state[0] // TASK_EDGES
        current = current.coalesce(tasks)
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n"))
        large = join_totals(both, least, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = durable(_oriented(large)).coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = join_totals(large, least, "u", "v").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = durable(_oriented(small.union(least.select("u", F.col("m").alias("v")))))
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
