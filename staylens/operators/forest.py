"""Regression forests that Spark grows and applies in parallel, with out-of-bag predictions.

Trees are made of groups, each with a bootstrap sample of its own: how often a
row is in it is a Poisson(1) draw from a hash of the row's key, and every tree
draws again from its group's sample. About 37% of the rows are in none of a
group's trees, and every row is left out by one group at least, so out-of-bag
predictions come from all trees whose sample left the row out. The draws don't
depend on partitioning, so reruns agree.

Feature values are cut into bins once. Nodes that hold many rows are split by
histograms that all tasks add up, one job for each level. As soon as a node is
small enough, its rows go to one task, which grows all that is below it. The
grown trees are rows of a table: the driver only knows the splits of the large
nodes, and predictions come from a join of trees and rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.hashing import poisson_one, uniform
from staylens.operators import trees
from staylens.sources.checkpoints import durable

# MLlib's deepest allowed tree; stands in for "no depth limit".
MAX_DEPTH_LIMIT = 30
#: Thresholds tried for a feature are this many quantiles at most.
BINS = 32
#: Rows of a node from which on all tasks split it together.
LARGE_NODE = 500_000
#: Trees that a task grows from the same rows.
TREES_PER_TASK = 10


def min_instances(min_samples_split: int, min_samples_leaf: int) -> int:
    """MLlib's per-child minimum that best matches a split minimum and a leaf minimum.

    MLlib has no minimum for splitting a node; requiring each child to hold
    at least half of it guarantees the node had that many rows.
    """
    return max(int(min_samples_leaf), int(math.ceil(min_samples_split / 2)))


def depth(max_depth: int | None) -> int:
    return MAX_DEPTH_LIMIT if max_depth is None else min(int(max_depth), MAX_DEPTH_LIMIT)


def bag_draws(seed: int, dataset: str, key, groups: int) -> Column:
    """How often a row is in each group's bootstrap sample, as an array.

    A row that all samples would hold is taken out of one of them.
    """
    uniforms = F.array(*[uniform(seed, f"bag:{dataset}:{g}", key) for g in range(groups)])
    spare = F.floor(uniform(seed, f"spare:{dataset}", key) * groups)
    times = F.transform(uniforms, poisson_one)
    return F.when(F.array_contains(times, 0), times).otherwise(F.transform(times, lambda n, g: F.when(g == spare, F.lit(0)).otherwise(n)))


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Turn an array<double> feature column into an MLlib vector column."""
    return df.withColumn(features, array_to_vector(F.col(features)))


def _bin_edges(rows: DataFrame) -> list[list[float]]:
    """For each feature, the values up to which its bins reach; the last bin is open."""
    width = rows.select(F.size("features")).first()[0]
    shares = [i / BINS for i in range(BINS)]
    found = rows.select(F.posexplode("features").alias("feature", "value")).groupBy("feature").agg(F.percentile_approx("value", shares, F.lit(10_000)).alias("edges"))
    edges = {r["feature"]: sorted(set(r["edges"])) for r in found.collect()}
    return [edges[f] for f in range(width)]


def _packed(rows: DataFrame, edges: Sequence[Sequence[float]]) -> DataFrame:
    """Blocks of rows: the bins of all features as bytes, other columns as arrays."""
    others = [c for c in rows.columns if c != "features"]
    schema = ", ".join([f"`{c}` array<{rows.schema[c].dataType.simpleString()}>" for c in others] + ["bins binary"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                bins = np.stack([np.searchsorted(e, values[:, f]) for f, e in enumerate(edges)]).astype(np.uint8)
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in others]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([bins.tobytes()], pa.binary())], names=[*others, "bins"])

    return rows.select(*others, "features").mapInArrow(pack, schema)


@dataclass
class GroupedForest:
    """A regression forest: groups of trees that share a bootstrap sample."""

    dataset: str
    seed: int
    key: str
    #: Trees of each group.
    sizes: list[int]
    edges: list[list[float]]
    #: Decrease of the squared error by each feature in the large nodes.
    gains: list[float]
    #: Least and greatest label of the training rows.
    low: float
    high: float
    #: The grown trees: group, tree, path, nodes, gains.
    grown: DataFrame

    @property
    def num_trees(self) -> int:
        return sum(self.sizes)

    def _scored(self, df: DataFrame) -> DataFrame:
        """(key, label, sums): for each row and group, the sum of its trees' predictions."""
        rows = df.select(F.col(self.key).alias("key"), "label", vector_to_array("features").alias("features"))
        blocks = durable(_packed(rows, self.edges).withColumn("block", F.monotonically_increasing_id()))
        groups = len(self.sizes)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, bins, sums = None, None, None
            for batch in batches:
                for row in batch.to_pylist():
                    if row["block"] != block:
                        if block is not None:
                            yield pa.RecordBatch.from_pydict({"block": [block], "sums": [sums.tobytes()]})
                        block, bins = row["block"], np.frombuffer(row["bins"], np.uint8).reshape(row["features"], -1)
                        sums = np.zeros((groups, bins.shape[1]))
                    trees.add_predictions(sums[row["group"]], bins, row["path"], row["nodes"])
            if block is not None:
                yield pa.RecordBatch.from_pydict({"block": [block], "sums": [sums.tobytes()]})

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, parts in enumerate(batch.column("parts").to_pylist()):
                    key, label = (batch.column(c)[i].values for c in ("key", "label"))
                    sums = np.sum([np.frombuffer(p) for p in parts], axis=0).reshape(groups, -1).T
                    sums = pa.ListArray.from_arrays(pa.array(np.arange(len(key) + 1) * groups, pa.int32()), pa.array(sums.ravel()))
                    yield pa.RecordBatch.from_arrays([key, label, sums], names=["key", "label", "sums"])

        pairs = blocks.select("block", "bins", F.lit(len(self.edges)).alias("features")).crossJoin(self.grown.select("group", "path", "nodes").hint("shuffle_replicate_nl"))
        parts = pairs.mapInArrow(score, "block long, sums binary").groupBy("block").agg(F.collect_list("sums").alias("parts"))
        kinds = {c: rows.schema[c].dataType.simpleString() for c in ("key", "label")}
        scored = blocks.select("block", "key", "label").join(parts, "block").drop("block")
        return scored.mapInArrow(unpack, f"key {kinds['key']}, label {kinds['label']}, sums array<double>").withColumnRenamed("key", self.key)

    def _mean(self, total: Column, count: Column) -> Column:
        return F.when(count > 0, F.least(F.greatest(F.try_divide(total, count), F.lit(self.low)), F.lit(self.high)))

    def predict(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """(key, label, prediction): the mean prediction of all trees."""
        total = sum(F.col("sums")[g] for g in range(len(self.sizes)))
        return self._scored(df).select(self.key, "label", self._mean(total, F.lit(self.num_trees)).alias(prediction))

    def oob_predict(self, df: DataFrame, prediction: str = "oob_prediction") -> DataFrame:
        """(key, label, oob_prediction): the mean over the trees whose sample left the row out."""
        scored = self._scored(df).withColumn("_bags", bag_draws(self.seed, self.dataset, self.key, len(self.sizes)))
        unseen = [F.col("_bags")[g] == 0 for g in range(len(self.sizes))]
        total = sum(F.when(out, F.col("sums")[g]).otherwise(0.0) for g, out in enumerate(unseen))
        count = sum(F.when(out, F.lit(self.sizes[g])).otherwise(0) for g, out in enumerate(unseen))
        return scored.select(self.key, "label", self._mean(total, count).alias(prediction))

    def feature_importances(self) -> list[float]:
        """Decreases of the squared error summed over all trees and normalised to sum to 1."""
        acc = list(self.gains)
        for f, gain in self.grown.select(F.posexplode("gains")).groupBy("pos").agg(F.sum("col")).collect():
            acc[f] += gain
        total = sum(acc)
        return [v / total if total > 0 else 0.0 for v in acc]


def fit_trees(rows: DataFrame, params: Mapping, num_trees: int, seed: int) -> RandomForestRegressionModel:
    """One MLlib forest over ``label`` and vector ``features``, for forests small enough for the driver."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=depth(params["max_depth"]),
        minInstancesPerNode=min_instances(params["min_samples_split"], params["min_samples_leaf"]),
        featureSubsetStrategy=params.get("feature_subset", "all"),
        bootstrap=True,
        maxBins=32,
        maxMemoryInMB=512,
        cacheNodeIds=True,
        seed=seed,
    ).fit(rows)


def _split_large(blocks: DataFrame, rule: trees.Rule, nodes: Sequence[trees.Node]) -> dict[int, tuple]:
    """The best split of each node, by its place in ``nodes``, from histograms over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                block = trees.Block.of(row, rule)
                for i, node in enumerate(nodes):
                    sums[i] = sums.get(i, 0) + trees.histogram(block, node, rule)
        for i, found in sums.items():
            yield pa.RecordBatch.from_pydict({"node": pa.array([i], pa.int32()), "sums": [found.tobytes()]})

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(s) for s in table.column("sums").to_pylist()], axis=0)
        i = key[0].as_py()
        return pa.Table.from_pylist([{"node": i, **trees.best_split(total.reshape(2, -1), nodes[i], rule)}], schema=pa.schema([("node", pa.int32()), ("feature", pa.int32()), ("cut", pa.int32()), ("gain", pa.float64()), ("left", pa.float64()), ("right", pa.float64())]))

    found = blocks.mapInArrow(count, "node int, sums binary").groupBy("node").applyInArrow(choose, "node int, feature int, cut int, gain double, left double, right double")
    return {r["node"]: r for r in found.collect()}


def _rule(edges: Sequence[Sequence[float]], params: Mapping, seed: int, scale: float) -> trees.Rule:
    """How a forest's trees grow on rows with these bins."""
    subset = {"all": len(edges), "sqrt": math.ceil(math.sqrt(len(edges)))}[params.get("feature_subset", "all")]
    return trees.Rule(tuple(len(e) + 1 for e in edges), depth(params["max_depth"]), int(params["min_samples_split"]), int(params["min_samples_leaf"]), subset, seed, scale)


def _divided(blocks: DataFrame, rule: trees.Rule, roots: Sequence[trees.Node], large_node: int) -> tuple[list[trees.Node], list[float]]:
    """Splits nodes until each is small enough for a task; also the decrease of the squared error by each feature."""
    gains, ready, large = [0.0] * len(rule.widths), [], roots
    while large:
        found, below = _split_large(blocks, rule, large), []
        for i, node in enumerate(large):
            split = found[i]
            if split["feature"] < 0:
                ready.append(node)
                continue
            gains[split["feature"]] += split["gain"]
            for right in (False, True):
                child = trees.Node(node.group, node.tree, (*node.path, (split["feature"], split["cut"], int(right))))
                (below if split["right" if right else "left"] > large_node else ready).append(child)
        large = below
    return ready, gains


def fit_forest(train: DataFrame, dataset: str, params: Mapping, seed: int, key: str = "admission_id", groups: int = 10, large_node: int = LARGE_NODE) -> GroupedForest:
    """Fit a forest of ``params['num_trees']`` trees in ``groups`` groups, each on a bootstrap sample of its own.

    ``train`` needs ``key``, ``label`` and a vector ``features`` column. Nodes with more than
    ``large_node`` rows are split by all tasks together.
    """
    num_trees = params["num_trees"]
    groups = max(2, min(groups, num_trees))
    draws = F.xxhash64(F.lit(seed), F.lit(dataset), key)
    rows = durable(train.select(F.col("label").cast("double").alias("label"), draws.alias("draw"), bag_draws(seed, dataset, key, groups).cast("array<int>").alias("bags"), vector_to_array("features").alias("features")))
    count, low, high = rows.agg(F.count("*"), F.min("label"), F.max("label")).first()
    if not count:
        raise ValueError(f"there are no rows to fit the forest of {dataset} on")
    edges = _bin_edges(rows)
    blocks = _packed(rows, edges).cache()
    rule = _rule(edges, params, seed, max(abs(low), abs(high)))
    roots = [trees.Node(t * groups // num_trees, t, ()) for t in range(num_trees)]
    ready, gains = _divided(blocks, rule, roots, large_node) if count > large_node else (roots, [0.0] * len(edges))

    alike = defaultdict(list)
    for node in ready:
        alike[node.group, node.path].append(node)
    work = [nodes[i : i + TREES_PER_TASK] for nodes in alike.values() for i in range(0, len(nodes), TREES_PER_TASK)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = trees.Block.of(row, rule)
                for i, nodes in enumerate(work):
                    part = block.within(nodes, rule)
                    if len(part.label):
                        yield pa.RecordBatch.from_pydict({"work": pa.array([i], pa.int32()), **{k: [v.tobytes()] for k, v in vars(part).items()}})

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        nodes = work[key[0].as_py()]
        found = list(trees.grow(trees.Block.joined(table.to_pylist(), rule), nodes, rule))
        return pa.Table.from_pylist(found, schema=trees.GROWN)

    dealt = blocks.mapInArrow(deal, "work int, label binary, draw binary, bags binary, bins binary").repartitionByRange(len(work), "work")
    grown = durable(dealt.groupBy("work").applyInArrow(grow, "group int, tree int, path array<array<int>>, nodes binary, gains array<double>"))
    blocks.unpersist()
    sizes = dict(grown.groupBy("group").agg(F.count_distinct("tree")).collect())
    return GroupedForest(dataset, seed, key, [sizes.get(g, 0) for g in range(groups)], edges, gains, low, high, grown)


def cross_validate(train: DataFrame, candidates: Sequence[Mapping], seed: int, key: str = "admission_id", fold: str = "fold", large_node: int = LARGE_NODE) -> DataFrame:
    """(candidate, fold, mse): the error on each fold of forests fitted on the other folds.

    ``candidate`` is a place in ``candidates``, parameters that share their ``feature_subset``. Every tree has a
    bootstrap sample of its own. Limits on depth and splits only say where a tree stops, and a smaller forest is the
    first trees of a larger one, so candidates with the same leaf size are scored on the same trees. No tree is kept:
    tasks score the rows of the fold as soon as they have grown a tree.
    """
    draws = F.xxhash64(F.lit(seed), F.lit("folds"), key)
    rows = durable(train.select(F.col("label").cast("double").alias("label"), draws.alias("draw"), F.col(fold).alias("fold"), vector_to_array("features").alias("features")))
    count, low, high, folds = rows.agg(F.count("*"), F.min("label"), F.max("label"), F.sort_array(F.collect_set("fold"))).first()
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in two folds at least")
    edges = _bin_edges(rows)
    # A fold's trees are a group, whose sample is every row outside the fold.
    bags = F.array(*[(F.col("fold") != f).cast("int") for f in folds])
    blocks = _packed(rows.select("label", "draw", bags.alias("bags"), "features"), edges).withColumn("block", F.monotonically_increasing_id()).cache()

    forests = [trees.Limits(int(c["num_trees"]), depth(c["max_depth"]), int(c["min_samples_split"]), int(c["min_samples_leaf"])) for c in candidates]
    alike = defaultdict(list)
    for leaf in sorted({f.min_leaf for f in forests}):
        same = [f for f in forests if f.min_leaf == leaf]
        most = {"max_depth": max(f.max_depth for f in same), "min_samples_split": min(f.min_split for f in same), "min_samples_leaf": leaf}
        rule = _rule(edges, {**candidates[0], **most}, seed, max(abs(low), abs(high)))
        nodes = [trees.Node(g, t, ()) for g in range(len(folds)) for t in range(max(f.trees for f in same))]
        if count > large_node:
            # Below the least depth and the greatest split minimum, forests may differ in where they stop.
            shared = rule._replace(max_depth=min(f.max_depth for f in same), min_split=max(f.min_split for f in same))
            nodes, _ = _divided(blocks, shared, nodes, large_node)
        for node in nodes:
            alike[node.group, node.path].append((rule, node))
    work = [sorted(pairs, key=lambda p: p[1].tree)[i : i + 2 * TREES_PER_TASK] for pairs in alike.values() for i in range(0, len(pairs), 2 * TREES_PER_TASK)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = trees.Block.of(row, rule)
                for i, pairs in enumerate(work):
                    part, place = block.reaching(pairs[0][1])
                    if len(place):
                        yield pa.RecordBatch.from_pydict({"work": pa.array([i], pa.int32()), "block": [row["block"]], "place": [place.tobytes()], **{k: [v.tobytes()] for k, v in vars(part).items()}})

    def score(key: tuple, table: pa.Table) -> pa.Table:
        found = list(trees.held_out_sums(table.to_pylist(), work[key[0].as_py()], forests))
        return pa.Table.from_pylist(found, schema=pa.schema([("block", pa.int64()), ("fold", pa.int32()), ("place", pa.binary()), ("label", pa.binary()), ("sums", pa.binary())]))

    def errors(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        places = [np.frombuffer(p["place"], np.int32) for p in parts]
        size = 1 + max((int(p.max()) for p in places if len(p)), default=-1)
        sums, label, held = np.zeros((len(forests), size)), np.zeros(size), np.full(size, -1)
        for part, place in zip(parts, places):
            sums[:, place] += np.frombuffer(part["sums"]).reshape(len(forests), -1)
            label[place], held[place] = np.frombuffer(part["label"]), part["fold"]
        squared = (sums / np.array([[f.trees] for f in forests]) - label) ** 2
        found = [{"candidate": i, "fold": folds[g], "rows": int((held == g).sum()), "squared": float(squared[i, held == g].sum())} for i in range(len(forests)) for g in range(len(folds))]
        return pa.Table.from_pylist(found, schema=pa.schema([("candidate", pa.int32()), ("fold", pa.int32()), ("rows", pa.int64()), ("squared", pa.float64())]))

    dealt = blocks.mapInArrow(deal, "work int, block long, place binary, label binary, draw binary, bags binary, bins binary").repartitionByRange(len(work), "work")
    scored = dealt.groupBy("work").applyInArrow(score, "block long, fold int, place binary, label binary, sums binary")
    total = durable(scored.groupBy("block").applyInArrow(errors, "candidate int, fold int, rows long, squared double"))
    blocks.unpersist()
    return total.groupBy("candidate", "fold").agg(F.try_divide(F.sum("squared"), F.sum("rows")).alias("mse"))


_ABOUT = "dataset string, seed long, key string, sizes array<int>, edges array<array<double>>, gains array<double>, low double, high double"


def save_forest(forest: GroupedForest, spark: SparkSession, path: str) -> None:
    """Write a fitted forest to a new folder."""
    about = (forest.dataset, forest.seed, forest.key, forest.sizes, forest.edges, forest.gains, forest.low, forest.high)
    spark.createDataFrame([about], _ABOUT).coalesce(1).write.parquet(f"{path}/about")
    forest.grown.write.parquet(f"{path}/trees")


def load_forest(spark: SparkSession, path: str) -> GroupedForest:
    """Read a forest that ``save_forest`` wrote."""
    about = spark.read.parquet(f"{path}/about").first()
    return GroupedForest(**about.asDict(), grown=spark.read.parquet(f"{path}/trees"))


def importance_rows(forest: GroupedForest, names: Sequence[str]) -> list[tuple[str, str, float]]:
    """(dataset, feature, importance) for every feature."""
    imp = forest.feature_importances()
    return [(forest.dataset, n, float(imp[i]) if i < len(imp) else 0.0) for i, n in enumerate(names)]
