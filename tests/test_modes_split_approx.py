"""Laws of the mode fit, the stratified split and the approximate estimators."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from twinrows.operators import density as D
from twinrows.operators import modes as MO
from twinrows.operators import quality as Q
from twinrows.operators import split as SP
from twinrows.plans import jobs


@pytest.fixture(scope="module")
def real(spark, sf001):
    return jobs.real_table(spark, sf001)


@pytest.fixture(scope="module")
def modes(real):
    return MO.fit_modes(real).cache()


def test_mode_laws(real, modes):
    long = MO._long(real, MO.NUMERIC_COLUMNS, "Class")
    stats = long.groupBy("Class", "column_name").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
    per = modes.groupBy("Class", "column_name").agg(
        F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("mean")).alias("wm"), F.first("loglik").alias("ll"), F.min("sd").alias("sd"), F.min("weight").alias("minw")
    )
    for r in per.join(stats, ["Class", "column_name"]).collect():
        assert math.isclose(r["w"], 1.0, abs_tol=1e-9)
        assert math.isclose(r["wm"], r["m"], rel_tol=1e-6, abs_tol=1e-6)
        assert r["sd"] > 0 and r["minw"] > 0
        if r["s"] > 0:
            single = -math.log(r["s"]) - 0.5 * math.log(2 * math.pi) - 0.5
            assert r["ll"] >= single - 1e-6
    assert modes.filter("Class = 0 and column_name = 'V5'").count() >= 2


def test_constant_column_gets_one_mode(spark):
    df = spark.createDataFrame([(float(i % 3), 5.0, 0) for i in range(50)], "Time double, V1 double, Class int")
    m = MO.fit_modes(df, ["Time", "V1"]).filter("column_name = 'V1'").collect()
    assert len(m) == 1 and m[0]["sd"] > 0


def test_normalize_round_trip(real, modes):
    out = MO.normalize_by_mode(real, modes)
    bad = out.filter(F.abs(F.col("decoded") - F.col("value")) > 1e-9 * F.greatest(F.abs("value"), F.lit(1.0)))
    assert bad.count() == 0
    assert out.join(modes.select("Class", "column_name", "mode"), ["Class", "column_name", "mode"], "left_anti").count() == 0


def test_split_quotas_and_independence(real):
    split = SP.stratified_split(real).cache()
    labelled = real.filter("Class is not null")
    assert split.count() == labelled.count()
    counts = {r[0]: r[1] for r in labelled.groupBy("Class").count().collect()}
    quotas = SP.split_quotas(counts)
    got = {r[0]: r[1] for r in split.filter("split = 'test'").groupBy("Class").count().collect()}
    assert got == {c: q for c, q in quotas.items() if q}
    again = SP.stratified_split(real.repartition(7)).select("txn_id", "Class", "split")
    assert split.select("txn_id", "Class", "split").exceptAll(again).count() == 0


def test_split_quota_rule():
    assert SP.split_quotas({0: 2902, 1: 9}) == {0: 726, 1: 2}
    assert SP.split_quotas({0: 1, 1: 1}) == {0: 1, 1: 0}


def test_approx_ks_within_001(spark, sf001):
    exact = {r["column_name"]: r["score"] for r in jobs.ks_complement(spark, sf001).collect()}
    approx = {r["column_name"]: r["score"] for r in jobs.approx_ks_complement(spark, sf001).collect()}
    for c, s in exact.items():
        assert (s is None) == (approx[c] is None)
        if s is not None:
            assert abs(s - approx[c]) <= 0.01 and 0 <= approx[c] <= 1


def test_approx_kde_within_one_percent_of_peak(spark, sf001):
    exact = jobs.kernel_density(spark, sf001)
    approx = jobs.approx_kernel_density(spark, sf001).withColumnRenamed("density", "a").withColumnRenamed("x", "ax")
    joined = exact.join(approx, ["side", "column_name", "point"], "full")
    assert joined.filter(F.col("density").isNull() | F.col("a").isNull()).count() == 0
    peak = F.max("density").over(Window.partitionBy("side", "column_name"))
    worst = joined.select((F.abs(F.col("density") - F.col("a")) / peak).alias("e")).agg(F.max("e")).collect()[0][0]
    assert worst <= 0.01


def test_kde_integrates_to_about_one(spark, sf001):
    kd = jobs.kernel_density(spark, sf001).filter("column_name = 'V2' and side = 'real'").orderBy("point").collect()
    step = kd[1]["x"] - kd[0]["x"]
    assert abs(sum(r["density"] for r in kd) * step - 1.0) < 0.02


def test_histogram_integrates_to_one(spark, sf001):
    h = D.histogram_density(jobs.real_table(spark, sf001), jobs.synthetic_run(spark, sf001), ["Amount"])
    for r in h.groupBy("side").agg(F.sum(F.col("density") * (F.col("bin_hi") - F.col("bin_lo"))).alias("area")).collect():
        assert abs(r["area"] - 1.0) < 1e-9


def test_quality_is_in_unit_interval(spark, sf001):
    for r in jobs.evaluate_all_runs(spark, sf001).collect():
        for c in ("shape_score", "trend_score", "overall_quality"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0
    trends = Q.column_pair_trends(jobs.real_table(spark, sf001), jobs.synthetic_run(spark, sf001, 7004))
    assert trends.filter("score < 0 or score > 1").count() == 0


def test_denormalize_inverts_normalize(real, modes):
    encoded = MO.normalize_by_mode(real, modes).withColumnRenamed("value", "original")
    back = MO.denormalize(encoded.drop("decoded"), modes)
    bad = back.filter(F.abs(F.col("value") - F.col("original")) > 1e-9 * F.greatest(F.abs("original"), F.lit(1.0)))
    assert bad.count() == 0 and back.count() == encoded.count()


def test_encode_categories_uses_fitted_intervals(spark, real):
    from twinrows.operators.categories import encode_categories, fit_categories

    fitted = fit_categories(real)
    coded = encode_categories(real, fitted).cache()
    assert coded.count() == real.count()
    assert coded.filter(F.col("entry_mode_index").isNull() | F.col("Class_index").isNull()).count() == 0
    top = fitted.filter("column_name = 'entry_mode'").orderBy("cum_lo").first()
    row = coded.filter(F.col("entry_mode").eqNullSafe(F.lit(top["value"]))).select("entry_mode_index", "entry_mode_u").first()
    assert row["entry_mode_index"] == 0 and abs(row["entry_mode_u"] - (top["cum_lo"] + top["cum_hi"]) / 2) < 1e-12


def test_unseen_category_encodes_as_null(spark, real):
    from twinrows.operators.categories import encode_categories, fit_categories

    fitted = fit_categories(real)
    # Made-up rows for the test: one known entry mode, one never seen when fitting.
    rows = spark.createDataFrame([("chip", 0), ("teleport", 1)], "entry_mode string, Class int")
    coded = {r["entry_mode"]: r for r in encode_categories(rows, fitted).collect()}
    assert coded["chip"]["entry_mode_index"] is not None
    assert coded["teleport"]["entry_mode_index"] is None and coded["teleport"]["entry_mode_u"] is None
    assert coded["teleport"]["Class_index"] is not None
