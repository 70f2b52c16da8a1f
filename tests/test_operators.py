"""Operators and column functions on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.codes import bucket_code_ranges
from staylens.functions.categories import group_by_keyword, keep_levels, remap_levels
from staylens.functions.pressure import mean_arterial_pressure, split_blood_pressure
from staylens.functions.time import duration_hours, elapsed
from staylens.operators import aggregates, cleaning, dedupe, encoding, joins, measurements, outliers, temporal
from staylens.plans import features as feature_plan

T0 = dt.datetime(2131, 1, 1, 8, 0, 0)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_negative_stays_only_are_dropped(spark):
    df = spark.createDataFrame(
        [("a", T0, T0 - dt.timedelta(seconds=1)), ("b", T0, T0), ("c", T0, None)],
        "id string, s timestamp_ntz, e timestamp_ntz",
    )
    assert rows(cleaning.drop_negative_durations(df, "s", "e"), "id") == [("b",), ("c",)]


def test_cleaning_rules_and_repeated_service_rows(spark):
    adm = spark.createDataFrame(
        [("p", "1", T0, T0 + dt.timedelta(hours=1)), ("p", "2", T0, T0 + dt.timedelta(hours=1)),
         ("p", "3", T0, T0 + dt.timedelta(hours=1)), ("p", "4", T0, T0 + dt.timedelta(hours=1))],
        "patient_id string, admission_id string, admission_time timestamp_ntz, discharge_time timestamp_ntz",
    )
    svc = spark.createDataFrame(
        [("p", "2", "MED", "SURG"),  # lone row with a previous service: removed
         ("p", "3", "MED", "SURG"), ("p", "3", "MED", "SURG"),  # exact repeat: two rows, kept
         ("p", "4", None, "MED"), ("p", "9", None, "MED")],  # id 9 is not an admission
        "patient_id string, admission_id string, previous_service string, current_service string",
    )
    classified = cleaning.classify_admissions(adm, svc)
    assert rows(classified, "admission_id", "reason") == [("1", "no_service"), ("2", "service_error"), ("3", None), ("4", None)]
    assert rows(cleaning.clean_admissions(adm, svc), "admission_id") == [("3",), ("4",)]


def test_drg_choice_prefers_complete_then_highest(spark):
    drg = spark.createDataFrame(
        [("a", None, None), ("a", 2, 4), ("a", 3, 1), ("a", 3, 1), ("b", None, 2), ("b", 1, None)],
        "admission_id string, drg_severity int, drg_mortality int",
    )
    out = rows(feature_plan.drg_scores(drg))
    assert out == [("a", 3, 1, 4), ("b", 1, None, 2)]


def test_interval_join_bounds_are_inclusive(spark):
    spans = spark.createDataFrame(
        [("p", "x", T0, T0 + dt.timedelta(days=3))], "patient_id string, admission_id string, s timestamp_ntz, e timestamp_ntz"
    )
    second = dt.timedelta(seconds=1)
    pts = spark.createDataFrame(
        [("p", T0 - dt.timedelta(days=2)), ("p", T0 + dt.timedelta(days=3)), ("p", T0 - dt.timedelta(days=2) - second),
         ("p", T0 + dt.timedelta(days=3) + second), ("q", T0)],
        "patient_id string, chartdate timestamp_ntz",
    )
    out = joins.interval_join(spans, pts, "patient_id", "chartdate", "s", "e", F.make_dt_interval(F.lit(2)))
    assert rows(out, "chartdate") == [(T0 - dt.timedelta(days=2),), (T0 + dt.timedelta(days=3),)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_refresh_keeps_unmatched_rows(spark):
    stored = spark.createDataFrame([("a", 0, "x"), ("b", 7, "y")], "admission_id string, n int, other string")
    upd = spark.createDataFrame([("a", 5)], "admission_id string, n int")
    once = joins.refresh_columns(stored, upd, "admission_id", ["n"])
    assert rows(once) == [("a", 5, "x"), ("b", 7, "y")]
    assert rows(joins.refresh_columns(once, upd, "admission_id", ["n"])) == rows(once)


def test_medication_counts_and_timing(spark):
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    emar = spark.createDataFrame(
        [("a", "Administered", T0 + 30 * m, T0, T0 + 40 * m),
         ("a", "Not Given", T0 - 90 * m, T0, T0 - 95 * m),
         ("a", "administered", T0, None, T0),  # wrong case: ordered, not given
         ("a", "Administered ", T0 + h, T0 + h, T0 + h),  # trailing space: not given
         ("b", None, T0, T0, None)],
        "admission_id string, event_txt string, chart_time timestamp_ntz, scheduletime timestamp_ntz, storetime timestamp_ntz",
    )
    act = aggregates.medication_activity(emar, presets.GIVEN_EVENTS)
    got = {r["admission_id"]: r for r in act.collect()}
    assert (got["a"]["medications_ordered"], got["a"]["medications_given"]) == (4, 1)
    assert got["a"]["delays"] == -h
    assert got["a"]["positive_store_lag"] == 10 * m
    assert (got["b"]["medications_ordered"], got["b"]["medications_given"]) == (1, 0)


def test_readmission_flags(spark):
    d = dt.timedelta
    stays = [
        ("1", T0, T0 + d(days=1)),  # first stay: 0
        ("2", T0 + d(days=1) - d(hours=1), T0 + d(days=2)),  # overlaps: gap -1 h -> 1
        ("3", T0 + d(days=2) + d(days=29, hours=23, minutes=59, seconds=59), T0 + d(days=40)),  # -> 1
        ("4", T0 + d(days=70), T0 + d(days=71)),  # gap exactly 30 days -> 0
    ]
    df = spark.createDataFrame([("p",) + s for s in stays], "patient_id string, admission_id string, admission_time timestamp_ntz, discharge_time timestamp_ntz")
    out = feature_plan.readmissions(df)
    assert rows(out, "admission_id", "readmission_status") == [("1", 0), ("2", 1), ("3", 1), ("4", 0)]


def test_duration_hours_discards_seconds(spark):
    df = spark.createDataFrame(
        [(T0, T0 + dt.timedelta(days=2, hours=5, minutes=20, seconds=59)), (T0, T0 - dt.timedelta(minutes=90, seconds=30)), (T0, None)],
        "s timestamp_ntz, e timestamp_ntz",
    )
    out = [r[0] for r in df.select(duration_hours(elapsed("s", "e"))).collect()]
    assert out == [Decimal("53.3333"), Decimal("-1.5000"), None]


def test_measurement_pivot_text_and_numeric(spark):
    d = T0
    vital = spark.createDataFrame(
        [("p", d, presets.WEIGHT, "99.5"), ("p", d, presets.WEIGHT, "180.2"), ("p", d, presets.BMI, "25"),
         ("p", d, presets.HEIGHT, "70"), ("q", d, presets.BMI, "20"), ("q", d, presets.BMI, "21"),
         ("q", d, presets.WEIGHT, "150"), ("q", d, presets.HEIGHT, ".")],
        "patient_id string, chartdate timestamp_ntz, result_name string, result_value string",
    )
    valid = measurements.valid_measurements(vital, presets.BODY_MEASURES)
    text = measurements.pivot_measurements(valid, ["patient_id", "chartdate"], presets.BMI, presets.WEIGHT, presets.HEIGHT, "text")
    num = measurements.pivot_measurements(valid, ["patient_id", "chartdate"], presets.BMI, presets.WEIGHT, presets.HEIGHT, "numeric")
    assert rows(text, "patient_id", "weight") == [("p", "99.5")]
    assert rows(num, "patient_id", "weight") == [("p", Decimal("180.2000"))]


def test_blood_pressure_split_and_map(spark):
    vital = spark.createDataFrame(
        [("p", T0, "120/90"), ("p", T0, "140/70"), ("q", T0, "128"), ("r", T0, " 110 / 60 "), ("s", T0, "1/2/3")],
        "patient_id string, chartdate timestamp_ntz, result_value string",
    )
    sbp, dbp = split_blood_pressure("result_value")
    split = rows(vital.select("patient_id", sbp, dbp))
    assert split[2] == ("q", Decimal("128.0000"), None)
    assert split[3] == ("r", Decimal("110.0000"), Decimal("60.0000"))
    assert split[4] == ("s", Decimal("1.0000"), Decimal("2.0000"))
    pivot = measurements.pivot_blood_pressure(vital, ["patient_id", "chartdate"])
    p = pivot.filter("patient_id = 'p'").select("sbp", "dbp", mean_arterial_pressure("sbp", "dbp").alias("map")).first()
    assert (p["sbp"], p["dbp"], p["map"]) == (Decimal("140.0000"), Decimal("90.0000"), Decimal("106.67"))


def test_procedure_ranges_text_and_prefix(spark):
    # Whole-text comparison puts "5" between "42" and "54"; the prefix rule needs two characters.
    df = spark.createDataFrame([("0040",), ("0401",), ("0501",), ("9904",), ("5",), ("V12",)], "code string")
    text = bucket_code_ranges("code", presets.PROCEDURE_RANGES, "18", "text")
    prefix = bucket_code_ranges("code", presets.PROCEDURE_RANGES, "18", "prefix")
    got = {r[0]: (r[1], r[2]) for r in df.select("code", text, prefix).collect()}
    assert got == {"0040": ("18", "0"), "0401": ("1", "1"), "0501": ("18", "1"), "9904": ("18", "17"), "5": ("10", "18"), "V12": ("18", "18")}


def test_category_groupings(spark):
    df = spark.createDataFrame(
        [("WHITE HISPANIC", "english", "PSYCH"), ("white", "Spanish", "CMED"), (" WHITE", "?", "urgent"), (None, None, None)],
        "race string, lang string, svc string",
    )
    out = df.select(
        group_by_keyword("race", presets.RACE_KEYWORDS, "Other"),
        keep_levels("lang", presets.COMMON_LANGUAGES, "Other"),
        remap_levels("svc", presets.SERVICE_GROUPS),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Hispanic/Latino", "Other", "PSYCH"),
        ("Other", "Spanish", "Medical"),
        ("White", "Other", "urgent"),
        (None, None, None),
    ]


def test_one_hot_fit_and_apply(spark):
    fit_df = spark.createDataFrame([("a",), ("b",), ("c",)], "x string")
    fitted = encoding.fit_one_hot(fit_df, ["x"])
    assert encoding.collect_vocabulary(fitted) == [("x", "b", "x_b"), ("x", "c", "x_c")]
    apply_df = spark.createDataFrame([("1", "a"), ("2", "c"), ("3", "z")], "k string, x string")
    long = encoding.indicators_long(apply_df, "k", fitted, ["x"])
    assert rows(long) == [("1", "x_b", 0.0), ("1", "x_c", 0.0), ("2", "x_b", 0.0), ("2", "x_c", 1.0), ("3", "x_b", 0.0), ("3", "x_c", 0.0)]


def test_integer_levels_sort_as_numbers(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",)], "procedure_category string")
    vocab = encoding.collect_vocabulary(encoding.fit_one_hot(df, ["procedure_category"], ["procedure_category"]))
    assert [v[1] for v in vocab] == ["2", "10"]


@pytest.mark.parametrize("zeros,flagged", [(8, False), (9, False), (10, True)])
def test_z_rule_threshold(spark, zeros, flagged):
    df = spark.createDataFrame([(str(i), 0.0) for i in range(zeros)] + [("x", 10.0)], "k string, v double")
    z = outliers.zscores(df, "k", ["v"])
    flags = outliers.flag_z_outliers(z, ["v"], 3.0)
    assert (flags.count() == 1) is flagged


def test_constant_column_flags_nothing(spark):
    df = spark.createDataFrame([(str(i), 5.0) for i in range(20)], "k string, v double")
    z = outliers.zscores(df, "k", ["v"])
    assert z.filter("z is not null").count() == 0
    assert outliers.flag_z_outliers(z, ["v"]).count() == 0


def test_range_rule_bounds_are_inliers(spark):
    df = spark.createDataFrame([("a", 35.9), ("b", 36.0), ("c", 84.0), ("d", 84.1)], "k string, height double")
    out = outliers.flag_range_outliers(df, "k", {"height": (36.0, 84.0)})
    assert rows(out, "k") == [("a",), ("d",)]


def test_histogram_counts_sum_to_rows(spark):
    df = spark.createDataFrame([(str(i), float(i % 7), None) for i in range(50)], "k string, value double, z double")
    df = df.withColumn("z", (F.col("value") - 3.0) / 2.0)
    h = outliers.histogram(df.withColumn("g", F.lit("x")), ["g"], 10)
    assert h.count() == 10
    assert sum(r["n"] for r in h.collect()) == 50
    last = h.filter("bin = 10").first()
    assert last["n"] == df.filter("value = 6.0").count()


def test_histogram_of_constant_values_uses_bin_one(spark):
    df = spark.createDataFrame([("a", 1.0, 0.5), ("b", 1.0, 0.5)], "k string, value double, z double").withColumn("g", F.lit("x"))
    h = {r["bin"]: r for r in outliers.histogram(df, ["g"], 10).collect()}
    assert h[1]["n"] == 2 and all(h[b]["n"] == 0 for b in range(2, 11))
    assert h[5]["lower"] == h[5]["upper"] == 0.5


def test_dedupe_is_idempotent_and_complements_duplicates(spark):
    df = spark.createDataFrame(
        [("a", "SURG", 1), ("a", "MED", 1), ("a", "MED", 1), ("b", "OBS", 2)], "admission_id string, first_service string, v int"
    )
    once = dedupe.dedupe_keep_first(df, "admission_id", ["first_service"])
    assert rows(once) == [("a", "MED", 1), ("b", "OBS", 2)]
    assert rows(dedupe.dedupe_keep_first(once, "admission_id", ["first_service"])) == rows(once)
    dups = dedupe.duplicate_rows(df, "admission_id", "first_service")
    assert rows(dups) == [("a", "MED", 2), ("a", "SURG", 3)]
    assert once.count() + dups.count() == df.count()


def test_gap_ties_break_on_admission_id(spark):
    df = spark.createDataFrame(
        [("p", "2", T0, T0 + dt.timedelta(hours=5)), ("p", "1", T0, T0 + dt.timedelta(hours=1))],
        "patient_id string, admission_id string, admission_time timestamp_ntz, discharge_time timestamp_ntz",
    )
    out = temporal.gap_since_previous(df, "patient_id", "admission_time", "discharge_time", "admission_id")
    got = {r["admission_id"]: r["gap"] for r in out.collect()}
    assert got == {"1": None, "2": -dt.timedelta(hours=1)}


def test_levels_except_is_exact_text(spark):
    df = spark.createDataFrame([("English",), ("english",), (" English",), ("?",), (None,), ("Spanish",)], "lang string")
    out = encoding.levels_except(df, "lang", presets.COMMON_LANGUAGES)
    assert rows(out) == [(" English",), ("?",), ("english",)]


def test_conditional_counts_and_lookup_attach(spark):
    child = spark.createDataFrame([("a", "Administered"), ("a", "Not Given"), ("b", None), (None, "Administered")], "k string, e string")
    got = rows(aggregates.count_children_where(child, "k", F.col("e").isin(list(presets.GIVEN_EVENTS)), "given", total="n"))
    assert got == [("a", 2, 1), ("b", 1, 0)]
    parent = spark.createDataFrame([("a",), ("z",)], "k string")
    lookup = spark.createDataFrame([("a", 1, 2), ("a", 3, 1)], "k string, s int, m int")
    out = joins.attach_lookup(parent, lookup, "k", ["s", "m"], [F.col("s"), F.col("m")])
    assert rows(out) == [("a", 3, 1), ("z", None, None)]


def test_select_categoricals_and_score_rules(spark):
    df = spark.createDataFrame([("x", 1, "y", None), ("x", None, "y", 2)], "a string, s int, b string, m int")
    assert encoding.select_categoricals(df, ["b"]).columns == ["a"]
    assert cleaning.drop_missing_scores(df, ["s", "m"]).count() == 0
    assert rows(cleaning.fill_missing_scores(df, ["s", "m"]), "s", "m") == [(0, 2), (1, 0)]
