"""Jobs that tune, fit and evaluate the length-of-stay forests.

Fitting is the expensive step, so within one Spark application the fitted
forests and their stored predictions are kept per source folder and shared
by every job below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.jobs.common import store_for
from staylens.jobs.preparation import modelling_data
from staylens.operators.profiling import union_all
from staylens.plans import preparation, study
from staylens.sources.store import source_fingerprint

_FORESTS: dict = {}
_SEARCHES: dict = {}

# Reference queries over a predictions table registered as the view
# ``forest_predictions`` (dataset, admission_id, split, label, prediction)
# and an out-of-bag table ``oob_predictions`` (dataset, admission_id, label,
# oob_prediction); the tests feed both with predictions of their own.
REGRESSION_METRICS_SQL = """
SELECT dataset, split, count(*) AS n, sqrt(avg(power(label - prediction, 2))) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(power(label - prediction, 2)) / var_pop(label) END AS r2
FROM forest_predictions GROUP BY dataset, split"""

OOB_METRICS_SQL = """
SELECT dataset, count(*) AS n, sqrt(avg(power(label - oob_prediction, 2))) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(power(label - oob_prediction, 2)) / var_pop(label) END AS r2
FROM oob_predictions WHERE oob_prediction IS NOT NULL GROUP BY dataset"""

MEAN_BASELINE_SQL = """
SELECT dataset, avg(label) AS test_mean, stddev_pop(label) AS baseline_rmse,
       sqrt(avg(power(label - prediction, 2))) AS model_rmse,
       CASE WHEN stddev_pop(label) > 0 THEN 1 - sqrt(avg(power(label - prediction, 2))) / stddev_pop(label) END AS improvement
FROM forest_predictions WHERE split = 'test' GROUP BY dataset"""

ACTUAL_VS_PREDICTED_SQL = """
SELECT dataset, admission_id, label AS actual, prediction AS predicted,
       max(label) OVER (PARTITION BY dataset) AS axis_max
FROM forest_predictions WHERE split = 'test'"""


def _key(spark: SparkSession, source_dir: str):
    return (spark.sparkContext.applicationId, source_dir, source_fingerprint(spark, source_dir))


def forest_results(spark: SparkSession, source_dir: str) -> dict:
    """Fit (once per application) one forest per dataset with the tuned parameters and store its outputs."""
    key = _key(spark, source_dir)
    if key not in _FORESTS:
        md = modelling_data(spark, source_dir)
        data = study.inputs(md["tables"], md["split"])
        fitted = study.fit_all(data, presets.FOREST_PARAMS)
        store = store_for(spark, source_dir)
        _FORESTS[key] = {
            "data": data,
            "tables": md["tables"],
            "forests": fitted,
            "names": md["names"],
            "split": md["split"],
            "predictions": store.replace("forest_predictions", study.predictions(fitted, data)),
            "oob": store.replace("oob_predictions", study.oob_predictions(fitted, data)),
            "importances": store.replace("feature_importances", study.importances(spark, fitted, md["names"])),
        }
    return _FORESTS[key]


def forest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test predictions of one length-of-stay forest per dataset."""
    return forest_results(spark, source_dir)["predictions"]


def oob_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each training row predicted only by trees that never saw it."""
    return forest_results(spark, source_dir)["oob"]


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised impurity importance of every feature in each dataset's forest."""
    return forest_results(spark, source_dir)["importances"]


def important_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features above 1% importance, the reduced feature set."""
    return study.important_features(feature_importances(spark, source_dir))


def top_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most important features of each dataset's forest."""
    return study.top_features(feature_importances(spark, source_dir))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and R squared of each forest on its train and test rows."""
    return study.regression_metrics(forest_predictions(spark, source_dir))


def oob_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and R squared of the out-of-bag predictions per dataset."""
    return study.oob_metrics(oob_predictions(spark, source_dir))


def mean_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each forest's test error against always predicting the test-label mean."""
    return study.mean_baseline(forest_predictions(spark, source_dir))


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error by dataset and split, the best model, and the 5-hour target test."""
    r = forest_results(spark, source_dir)
    return study.model_comparison(r["predictions"], r["oob"])


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and predicted stay hours on test rows, with the identity line's extent."""
    from staylens.operators.metrics import actual_vs_predicted as pairs

    return pairs(forest_predictions(spark, source_dir).filter(F.col("split") == "test"))


def _search(spark: SparkSession, source_dir: str, reduced: bool = False) -> DataFrame:
    key = _key(spark, source_dir) + (reduced,)
    if key not in _SEARCHES:
        if reduced:
            data, split = _reduced(spark, source_dir)["base"], forest_results(spark, source_dir)["split"]
        else:
            prepared = modelling_data(spark, source_dir)
            data, split = study.inputs(prepared["tables"], prepared["split"])["base"], prepared["split"]
        folds = preparation.folds(split)
        train = data.filter(F.col("split") == "train")
        name = "grid_search_reduced" if reduced else "grid_search"
        _SEARCHES[key] = store_for(spark, source_dir).replace(name, study.grid_search(spark, train, folds))
    return _SEARCHES[key]


def forest_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validated MSE of the 16 forest candidates on base training rows over three folds."""
    return _search(spark, source_dir)


def cv_best_vs_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validated RMSE of the best candidate against the default forest."""
    return study.best_vs_default(_search(spark, source_dir))


def _reduced(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Per dataset, the modelling rows with only the features above 1% importance."""
    r = forest_results(spark, source_dir)
    keep = {
        (row["dataset"], row["feature"])
        for row in study.important_features(r["importances"]).select("dataset", "feature").collect()
    }
    out = {}
    for name, df in r["data"].items():
        idx = [i for i, f in enumerate(r["names"][name]) if (name, f) in keep]
        from pyspark.ml.feature import VectorSlicer

        sl = VectorSlicer(inputCol="features", outputCol="_reduced", indices=idx)
        out[name] = sl.transform(df).drop("features").withColumnRenamed("_reduced", "features")
    return out


def reduced_feature_refit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune and fit again on the features above 1% importance; compare with the full feature set.

    One row per (dataset, feature set, split) with the number of features,
    RMSE and R squared, for train, test and out-of-bag rows.
    """
    full = forest_results(spark, source_dir)
    reduced = _reduced(spark, source_dir)
    params = dict(study.best_params(_search(spark, source_dir, reduced=True)), feature_subset="all")
    fitted = study.fit_all(reduced, params)
    pred = study.predictions(fitted, reduced)
    oob = study.oob_predictions(fitted, reduced)
    counts = {n: len(full["names"][n]) for n in full["names"]}
    red_counts = {n: int(len(reduced[n].select("features").first()["features"])) if reduced[n].head(1) else 0 for n in reduced}

    def table(p, o, label, widths):
        m = study.model_comparison(p, o).select("dataset", "split", "rmse", "r2")
        w = F.create_map(*[x for n, c in widths.items() for x in (F.lit(n), F.lit(c))])
        return m.select("dataset", F.lit(label).alias("feature_set"), "split", w[F.col("dataset")].alias("n_features"), "rmse", "r2")

    return table(full["predictions"], full["oob"], "full", counts).unionByName(table(pred, oob, "reduced", red_counts))


def length_of_stay_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune on base, fit one forest per dataset with the best parameters, and report errors and importances.

    One row per (dataset, split) with the tuned parameters, RMSE, R squared
    and the dataset's most important feature.
    """
    search = _search(spark, source_dir)
    best = study.best_params(search)
    tuned = dict(best, feature_subset="all")
    same = all(tuned[k] == presets.FOREST_PARAMS[k] for k in ("num_trees", "max_depth", "min_samples_split", "min_samples_leaf"))
    r = forest_results(spark, source_dir)
    if same:
        pred, oob, imp = r["predictions"], r["oob"], r["importances"]
    else:
        fitted = study.fit_all(r["data"], tuned)
        pred, oob = study.predictions(fitted, r["data"]), study.oob_predictions(fitted, r["data"])
        imp = study.importances(spark, fitted, r["names"])
    comp = study.model_comparison(pred, oob)
    top = study.top_features(imp, 1).select("dataset", F.col("feature").alias("top_feature"), F.col("importance").alias("top_importance"))
    n = union_all([study.regression_metrics(pred).select("dataset", "split", "n"), study.oob_metrics(oob).select("dataset", F.lit("oob").alias("split"), "n")])
    return comp.join(n, ["dataset", "split"], "left").join(top, "dataset", "left").select(
        "dataset",
        "split",
        "n",
        "rmse",
        "r2",
        "is_best",
        "meets_target",
        F.lit(best["num_trees"]).alias("num_trees"),
        F.lit(best["max_depth"]).cast("int").alias("max_depth"),
        F.lit(best["min_samples_split"]).alias("min_samples_split"),
        F.lit(best["min_samples_leaf"]).alias("min_samples_leaf"),
        "top_feature",
        "top_importance",
    )
