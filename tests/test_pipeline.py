"""Stored tables, restarts, streaming, forests, metrics and plan shape."""

import os
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from staylens import presets
from staylens.jobs import features, storage, streams
from staylens.jobs import preparation as preparation_jobs
from staylens.operators import forest as forests
from staylens.operators.splitting import assign_folds
from staylens.plans import build, study
from staylens.plans import features as feature_plan
from staylens.plans import preparation
from staylens.sources.export import export_csv, read_exported
from staylens.sources.store import TableStore
from staylens.sources.tables import read_sources
from tests.helpers import assert_same, data_dir, duck


@pytest.fixture(scope="module")
def small_dir():
    return data_dir("sf0.001")


def test_store_replaces_and_never_appends(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert not store.has("missing")


def test_cluster_stores_tables_in_a_mounted_warehouse(spark, small_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert spark.conf.get("spark.sql.warehouse.dir").startswith("file:")
    assert_same(features.clean_admissions(spark, small_dir), duck(small_dir), features.CLEAN_ADMISSIONS_SQL)


def test_build_resumes_without_changing_finished_steps(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-"))
    key = f"{small_dir}|{build.code_fingerprint()}"
    run = store.start_run(key)
    build.load_source_tables(spark, small_dir, store, run)
    src = build.stored_sources(store, run)
    store.write("clean_admissions", feature_plan.clean_admissions(src), run_id=run)
    first_version = store.current("clean_admissions", run)["version"]
    # The run stopped here; starting again resumes it.
    out = {r["table_name"]: (r["row_count"], r["column_count"]) for r in build.build_feature_tables(spark, small_dir, store).collect()}
    assert store.current("clean_admissions", run)["version"] == first_version
    assert {k: v[1] for k, v in out.items()} == {"features": 20, "base": 26, "vitals": 31, "bp": 30, "procedures": 28}
    con = duck(small_dir)
    assert_same(store.read("base", run_id=run).select(*feature_plan.BASE_COLUMNS), con, features.BASE_DATASET_SQL)


def test_stream_restart_counts_each_file_once(spark, small_dir):
    con = duck(small_dir)
    first = streams.stream_medication_counts(spark, small_dir)
    again = streams.stream_medication_counts(spark, small_dir)
    assert_same(first, con, streams.STREAM_MEDICATION_COUNTS_SQL)
    assert_same(again, con, streams.STREAM_MEDICATION_COUNTS_SQL)


def test_export_round_trip_keeps_rows(spark, small_dir):
    written = {r["dataset"]: r for r in storage.export_feature_csv(spark, small_dir).collect()}
    t = read_sources(spark, small_dir)
    base = feature_plan.base_dataset(t)
    assert written["base"]["rows_written"] == base.count()
    assert written["base"]["columns_written"] == 26
    typed = storage.read_exported_datasets(spark, small_dir)
    for name, df in preparation_jobs.materialize_datasets(spark, small_dir).items():
        assert typed.filter(F.col("dataset") == name).select(*df.columns).exceptAll(df).count() == 0
    assert typed.count() == sum(r["rows_written"] for r in written.values())
    back = storage.csv_round_trip(spark, small_dir)
    assert back.filter("dataset = 'base'").count() == 26


def test_load_source_tables_rejects_mistyped_files(spark):
    # A made-up admission table whose admission_time is text, not a timestamp.
    folder = tempfile.mkdtemp(prefix="badsrc-")
    spark.createDataFrame([("1", "2", "not a time")], "patient_id string, admission_id string, admission_time string").write.parquet(
        os.path.join(folder, "admission.parquet")
    )
    from staylens.sources.tables import read_source

    with pytest.raises(Exception):
        read_source(spark, folder, "admission").collect()


def _synthetic(spark, n=1500, seed=7):
    """Rows made up for the test: label = 10 * x0 + x1 + noise; x2 is noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.uniform(0, 10), rnd.uniform(0, 10), rnd.uniform(0, 10)]
        rows.append((f"{i:06d}", 10 * x[0] + x[1] + rnd.gauss(0, 3), x))
    df = spark.createDataFrame(rows, "admission_id string, label double, features array<double>")
    split = df.select(F.lit("d").alias("dataset"), "admission_id")
    from staylens.operators.splitting import train_test_split

    split = train_test_split(split, "admission_id", "d", 0.8, 0.2, 42)
    return forests.with_vector(df).join(split.select("admission_id", "split"), "admission_id")


def test_forest_beats_mean_and_scores_out_of_bag(spark):
    data = _synthetic(spark)
    train = data.filter("split = 'train'")
    test = data.filter("split = 'test'")
    forest = forests.fit_forest(train, "d", _params(60, 12, 10), 42, groups=6)
    pred = forest.predict(test)
    m = pred.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"), F.stddev_pop("label").alias("sd")).first()
    assert m["rmse"] < 0.5 * m["sd"]
    oob = forest.oob_predict(train)
    o = oob.agg(F.sqrt(F.avg((F.col("label") - F.col("oob_prediction")) ** 2)).alias("rmse"), F.count_if(F.col("oob_prediction").isNull()).alias("nulls")).first()
    assert o["nulls"] == 0
    tr = forest.predict(train).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    assert tr <= o["rmse"]
    imp = forest.feature_importances()
    assert abs(sum(imp) - 1) < 1e-6 and imp[0] == max(imp) and min(imp) >= 0
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert pred.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def _params(num_trees, max_depth, min_samples_split):
    return {"num_trees": num_trees, "max_depth": max_depth, "min_samples_split": min_samples_split, "min_samples_leaf": 1}


def test_bootstrap_samples_leave_every_row_out_somewhere(spark):
    train = _synthetic(spark, n=3000).filter("split = 'train'")
    draws = [r[0] for r in train.select(forests.bag_draws(42, "d", "admission_id", 4)).collect()]
    assert all(0 in row for row in draws)
    first = [row[0] for row in draws]
    assert 0.9 < sum(first) / len(first) < 1.05 and max(first) > 2
    # Forest kept in a folder gives the same predictions when it is read again.
    forest = forests.fit_forest(train, "d", _params(8, 8, 10), 42, groups=4)
    path = tempfile.mkdtemp(prefix="forest-") + "/kept"
    forests.save_forest(forest, spark, path)
    again = forests.load_forest(spark, path)
    assert sorted(map(tuple, again.predict(train).collect())) == sorted(map(tuple, forest.predict(train).collect()))


def test_out_of_bag_predictions_never_saw_the_row(spark):
    train = _synthetic(spark, n=300).filter("split = 'train'")
    # With labels that only the row itself could teach, rows are badly predicted out of bag.
    lonely = train.withColumn("label", F.when(F.col("admission_id") == train.first()["admission_id"], 1e6).otherwise(0.0))
    forest = forests.fit_forest(lonely, "d", _params(8, 8, 2), 42, groups=4)
    worst = forest.oob_predict(lonely).filter("label > 0").first()
    assert worst["oob_prediction"] == 0.0


def test_large_nodes_are_split_by_all_tasks_together(spark):
    data = _synthetic(spark, n=2000).repartition(3)
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    whole = forests.fit_forest(train, "d", _params(20, 12, 10), 42, groups=2)
    shared = forests.fit_forest(train, "d", _params(20, 12, 10), 42, groups=2, large_node=500)
    assert shared.grown.agg(F.min(F.size("path"))).first()[0] >= 1
    # Where a node is split makes no difference to the forest.
    expected = {r[0]: r[2] for r in whole.predict(test).collect()}
    found = {r[0]: r[2] for r in shared.predict(test).collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] - v) < 1e-6 for k, v in expected.items())
    assert all(abs(a - b) < 1e-6 for a, b in zip(shared.feature_importances(), whole.feature_importances()))


def test_a_search_scores_each_candidate_as_if_it_were_alone(spark):
    train = _synthetic(spark, n=900).filter("split = 'train'").drop("split").repartition(3)
    folds = assign_folds(train, "admission_id", 3, 42).select("admission_id", "fold")
    grid = {"num_trees": (4, 12), "max_depth": (None, 4), "min_samples_split": (2, 10), "min_samples_leaf": (1, 4)}
    together = {r["candidate"]: r["mean_mse"] for r in study.grid_search(spark, train, folds, grid, "all").collect()}
    # A leaf minimum counts even where the split minimum is more than twice as large.
    assert len(together) == 16 and together[3] != together[4]
    for i in (3, 8, 13):
        alone = {k: (v,) for k, v in study.candidates(grid)[i - 1].items()}
        assert abs(study.grid_search(spark, train, folds, alone, "all").first()["mean_mse"] - together[i]) < 1e-6
    # Where a node is split makes no difference to the errors.
    divided = forests.cross_validate(train.join(folds, "admission_id"), [dict(c, feature_subset="all") for c in study.candidates(grid)], 42, large_node=200)
    assert all(abs(r[1] - together[r[0] + 1]) < 1e-6 for r in divided.groupBy("candidate").agg(F.avg("mse")).collect())


def test_a_search_never_predicts_a_row_from_its_own_label(spark):
    rows = assign_folds(_synthetic(spark, n=300), "admission_id", 3, 42)
    one = rows.first()
    # With labels that only the row itself could teach, its whole label is the error of its fold.
    lonely = rows.withColumn("label", F.when(F.col("admission_id") == one["admission_id"], 1e6).otherwise(0.0))
    found = {r["fold"]: r["mse"] for r in forests.cross_validate(lonely, [_params(8, 8, 2)], 42).collect()}
    assert len(found) == 3
    assert abs(found[one["fold"]] * rows.filter(F.col("fold") == one["fold"]).count() - 1e12) < 1


def _copied(spark, source_dir):
    """A source folder whose tables are folders of part files, free to change."""
    folder = tempfile.mkdtemp(prefix="sources-")
    for table, df in read_sources(spark, source_dir, used_only=False).items():
        df.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_stores_take_tables_from_many_writers_at_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: store.write(f"t{i}", spark.range(i + 1)), range(24)))
    assert [store.read(f"t{i}").count() for i in range(24)] == list(range(1, 25))


def test_results_follow_changed_sources(spark, small_dir):
    folder = _copied(spark, small_dir)
    before = preparation_jobs.dedupe_keep_first(spark, folder).count()
    totals = {r["admission_id"]: r["events"] for r in streams.stream_medication_counts(spark, folder).collect()}
    admissions = read_sources(spark, small_dir, ["admission"], used_only=False)["admission"]
    admissions.orderBy("admission_id").limit(40).write.mode("overwrite").parquet(f"{folder}/admission.parquet")
    # Another batch of events arrives, and a table with a similar name lies beside them.
    events = read_sources(spark, small_dir, ["emar"], used_only=False)["emar"]
    events.write.mode("append").parquet(f"{folder}/emar.parquet")
    events.write.parquet(f"{folder}/emar_detail.parquet")
    assert preparation_jobs.dedupe_keep_first(spark, folder).count() <= 40 < before
    doubled = {r["admission_id"]: r["events"] for r in streams.stream_medication_counts(spark, folder).collect()}
    assert doubled == {k: 2 * n for k, n in totals.items()}


def test_a_single_level_leaves_no_text_among_the_features(spark):
    df = spark.createDataFrame([("1", "F", 3.0)], "admission_id string, gender string, age double")
    assert preparation.feature_names(df, []) == ["age"]


def test_exported_text_reads_back_the_same(spark):
    # Text made up to hold everything that CSV could lose.
    texts = [" WHITE ", 'a "quoted" word', "two\nlines", "comma, here", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="csv-"))
    export_csv(df, store, "t")
    assert {int(r["id"]): r["text"] for r in read_exported(store, "t").collect()} == dict(enumerate(texts))


def test_feature_selection_rules(spark):
    imp = spark.createDataFrame(
        [("d", "a", 0.5), ("d", "b", 0.3), ("d", "c", 0.01), ("d", "e", 0.19), ("d", "f", 0.0)], "dataset string, feature string, importance double"
    )
    assert sorted(r["feature"] for r in study.important_features(imp).collect()) == ["a", "b", "e"]
    top = study.top_features(imp, 2).collect()
    assert [(r["rank"], r["feature"]) for r in top] == [(1, "a"), (2, "b")]


def test_splits_are_disjoint_repeatable_and_near_target(spark):
    rows = spark.range(20000).select(F.lit("base").alias("dataset"), F.col("id").cast("string").alias("admission_id"), F.lit(1.0).alias("duration_hours"))
    s1 = preparation.split(rows)
    s2 = preparation.split(rows.repartition(7))
    assert s1.exceptAll(s2).count() == 0
    shares = {r["split"]: r["count"] / 20000 for r in s1.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.3) < 0.02 and abs(shares["test"] - 0.2) < 0.02
    folds = preparation.folds(s1)
    fs = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(fs) == 3 and max(fs) - min(fs) < 0.05 * sum(fs)


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    t = read_sources(spark, small_dir)
    a = feature_plan.admission_features(t)
    shuffled = {k: v.repartition(5) for k, v in t.items()}
    b = feature_plan.admission_features(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = a.agg(F.count_if(F.col("medications_given") > F.col("medications_ordered"))).first()[0]
    assert counts == 0
    assert a.select("medications_ordered").distinct().count() > 1


def test_plans_stay_in_the_jvm_and_prune_columns(spark, small_dir):
    t = read_sources(spark, small_dir)
    base = feature_plan.base_dataset(t)
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    emar_scan = [line for line in plan.splitlines() if "emar.parquet" in line or ("FileScan" in line and "chart_time" in line)]
    assert emar_scan and all("medication" not in line.split("ReadSchema")[-1] for line in emar_scan if "ReadSchema" in line)


def test_load_rerun_replaces_tables(spark, small_dir):
    from staylens.sources.store import TableStore

    first = {r["table_name"]: r["row_count"] for r in storage.load_source_tables(spark, small_dir).collect()}
    store = TableStore.for_sources(spark, small_dir, namespace="sources")
    v1 = store.current("source_emar")["version"]
    second = {r["table_name"]: r["row_count"] for r in storage.load_source_tables(spark, small_dir).collect()}
    assert first == second
    assert store.current("source_emar")["version"] != v1
