"""The length-of-stay study: tune on base, fit one forest per dataset, evaluate.

Inputs are the stored model tables (admission_id, label, features array)
with the repeatable split and folds. Forests are fitted by
``staylens.operators.forest``; predictions, out-of-bag scores and
importances are DataFrames, evaluated by grouped aggregates.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.operators import forest as forests
from staylens.operators import metrics
from staylens.operators.profiling import union_all

KEY = "admission_id"


def inputs(tables: Mapping[str, DataFrame], split: DataFrame) -> dict[str, DataFrame]:
    """Per dataset: (admission_id, label, features vector, split) over train and test rows."""
    out = {}
    for name, df in tables.items():
        s = split.filter((F.col("dataset") == name) & (F.col("split") != "unused")).select(KEY, "split")
        out[name] = forests.with_vector(df.join(s, KEY, "inner"))
    return out


def fit_all(data: Mapping[str, DataFrame], params: Mapping, seed: int = presets.SEED) -> dict:
    """One grouped forest per dataset, fitted on its train rows; datasets are fitted concurrently."""

    def fit(item):
        name, df = item
        return name, forests.fit_forest(df.filter(F.col("split") == "train"), name, params, seed)

    with ThreadPoolExecutor(max_workers=max(1, len(data))) as pool:
        return dict(pool.map(fit, list(data.items())))


def predictions(fitted: Mapping, data: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, admission_id, split, label, prediction) for every train and test row."""
    parts = []
    for name, df in data.items():
        p = fitted[name].predict(df).join(df.select(KEY, "split"), KEY, "inner")
        parts.append(p.select(F.lit(name).alias("dataset"), KEY, "split", "label", "prediction"))
    return union_all(parts)


def oob_predictions(fitted: Mapping, data: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, admission_id, label, oob_prediction) for every train row."""
    parts = []
    for name, df in data.items():
        o = fitted[name].oob_predict(df.filter(F.col("split") == "train"))
        parts.append(o.select(F.lit(name).alias("dataset"), KEY, "label", "oob_prediction"))
    return union_all(parts)


def importances(spark: SparkSession, fitted: Mapping, names: Mapping[str, Sequence[str]]) -> DataFrame:
    """(dataset, feature, importance) from the fitted forests."""
    rows = [r for n, f in fitted.items() for r in forests.importance_rows(f, names[n])]
    return spark.createDataFrame(rows, "dataset string, feature string, importance double")


def regression_metrics(pred: DataFrame) -> DataFrame:
    return metrics.regression_metrics(pred, ["dataset", "split"])


def oob_metrics(oob: DataFrame) -> DataFrame:
    return metrics.regression_metrics(oob.filter(F.col("oob_prediction").isNotNull()), ["dataset"], prediction="oob_prediction")


def model_comparison(pred: DataFrame, oob: DataFrame, target: float = presets.TARGET_RMSE_HOURS) -> DataFrame:
    rm = regression_metrics(pred).select("dataset", "split", "rmse", "r2")
    om = oob_metrics(oob).select("dataset", F.lit("oob").alias("split"), "rmse", "r2")
    return metrics.compare_models(rm.unionByName(om), target)


def mean_baseline(pred: DataFrame) -> DataFrame:
    test = pred.filter(F.col("split") == "test")
    model = regression_metrics(pred).filter(F.col("split") == "test")
    return metrics.mean_baseline(test, model)


def important_features(imp: DataFrame, threshold: float = presets.IMPORTANCE_THRESHOLD) -> DataFrame:
    """Features with importance strictly above the threshold, ascending."""
    return imp.filter(F.col("importance") > F.lit(threshold)).orderBy("dataset", "importance")


def top_features(imp: DataFrame, k: int = 5) -> DataFrame:
    return metrics.top_k(imp, "dataset", "importance", "feature", k).select("dataset", "rank", "feature", "importance")


def candidates(grid: Mapping[str, Sequence]) -> list[dict]:
    """Every combination of the grid, in a fixed order."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def mllib_params(candidate: Mapping) -> tuple[int, int, int]:
    """(numTrees, maxDepth, minInstancesPerNode) that come closest to a candidate in MLlib."""
    return (
        int(candidate["num_trees"]),
        forests.depth(candidate["max_depth"]),
        forests.min_instances(candidate["min_samples_split"], candidate["min_samples_leaf"]),
    )


def grid_search(
    spark: SparkSession,
    train: DataFrame,
    folds: DataFrame,
    grid: Mapping[str, Sequence] = presets.FOREST_GRID,
    feature_subset: str = presets.TUNING_FEATURE_SUBSET,
    seed: int = presets.SEED,
) -> DataFrame:
    """Mean cross-validated MSE of each grid candidate over the given folds.

    Returns one row per candidate with its rank (1 is best, ties by order).
    The ``mllib_`` columns hold the parameters that come closest to it in MLlib.
    """
    cands = candidates(grid)
    data = train.join(folds, KEY, "inner")
    errors = forests.cross_validate(data, [dict(c, feature_subset=feature_subset) for c in cands], seed, KEY)
    mse = dict(errors.groupBy("candidate").agg(F.avg("mse")).collect())
    rows = []
    for i, c in enumerate(cands):
        _, d, m = mllib_params(c)
        rows.append(
            (
                i + 1,
                int(c["num_trees"]),
                None if c["max_depth"] is None else int(c["max_depth"]),
                int(c["min_samples_split"]),
                int(c["min_samples_leaf"]),
                d,
                m,
                float(mse[i]),
                float(math.sqrt(mse[i])),
            )
        )
    order = sorted(range(len(rows)), key=lambda i: (rows[i][7], rows[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [row + (rank[i], rank[i] == 1) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        rows,
        "candidate int, num_trees int, max_depth int, min_samples_split int, min_samples_leaf int, "
        "mllib_max_depth int, mllib_min_instances int, mean_mse double, rmse double, rank int, is_best boolean",
    )


def best_params(search: DataFrame) -> dict:
    """The best candidate's parameters as a dict."""
    r = search.filter(F.col("rank") == 1).first()
    return {
        "num_trees": r["num_trees"],
        "max_depth": r["max_depth"],
        "min_samples_split": r["min_samples_split"],
        "min_samples_leaf": r["min_samples_leaf"],
    }


def best_vs_default(search: DataFrame, default: Mapping = presets.DEFAULT_FOREST) -> DataFrame:
    """Cross-validated RMSE of the best candidate and of the default forest."""
    is_default = (
        (F.col("num_trees") == default["num_trees"])
        & (F.col("min_samples_split") == default["min_samples_split"])
        & (F.col("min_samples_leaf") == default["min_samples_leaf"])
        & (F.col("max_depth").isNull() if default["max_depth"] is None else F.col("max_depth") == default["max_depth"])
    )
    best = search.filter(F.col("rank") == 1).withColumn("candidate_role", F.lit("best"))
    dflt = search.filter(is_default).withColumn("candidate_role", F.lit("default"))
    cols = ["candidate_role", "candidate", "num_trees", "max_depth", "min_samples_split", "min_samples_leaf", "mean_mse", "rmse"]
    return best.select(*cols).unionByName(dflt.select(*cols))
