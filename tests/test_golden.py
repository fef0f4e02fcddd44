"""Small cases computed by hand, and every grade boundary."""

import math

import pytest
from pyspark.sql import functions as F

from twinrows.functions.columns import QUALITY_THRESHOLDS, RETENTION_THRESHOLDS, grade, joint_verdict
from twinrows.operators import classify as C
from twinrows.operators import profile as P
from twinrows.operators import quality as Q


@pytest.fixture(scope="module")
def pair(spark):
    real = spark.createDataFrame(
        [(10.0, 1.0, 0), (20.0, 2.0, 0), (30.0, 3.0, 0), (40.0, 4.0, 1)], "Amount double, V1 double, Class int"
    )
    synth = spark.createDataFrame(
        [(10.0, 4.0, 0), (25.0, 3.0, 0), (50.0, 2.0, 1), (60.0, 1.0, 1)], "Amount double, V1 double, Class int"
    )
    return real, synth


def test_imbalance_and_gap(pair):
    real, synth = pair
    row = P.imbalance_summary(real).collect()[0]
    assert row["imbalance_ratio"] == 3.0 and row["fraud_pct"] == 25.0
    assert P.positive_rate_gap(real, synth).collect()[0]["gap_pct"] == 25.0


def test_summary(pair):
    real, synth = pair
    row = P.compare_summary(real, synth, ["Amount"]).collect()[0]
    assert (row["real_mean"], row["real_min"], row["real_max"]) == (25.0, 10.0, 40.0)
    assert math.isclose(row["real_std"], 12.909944, rel_tol=1e-6)


def test_shapes(pair):
    real, synth = pair
    rows = {r["column_name"]: r for r in Q.column_shapes(real, synth, ["Amount", "V1"], ["Class"]).collect()}
    assert rows["Amount"]["score"] == 0.5
    assert rows["V1"]["score"] == 1.0
    assert rows["Class"]["score"] == 0.75
    assert math.isclose(rows["Class"]["shape_score"], 0.75)


def test_correlation_similarity(pair):
    real, synth = pair
    row = Q.correlation_similarity(real, synth, ["Amount", "V1"]).collect()[0]
    assert math.isclose(row["score"], 0.006012, abs_tol=1e-6)


def test_binary_metrics(spark):
    rows = [(i, "m", 0, 0) for i in range(90)] + [(100 + i, "m", 0, 1) for i in range(2)]
    rows += [(200 + i, "m", 1, 0) for i in range(3)] + [(300 + i, "m", 1, 1) for i in range(5)]
    preds = spark.createDataFrame(rows, "txn_id long, model_name string, actual int, predicted int")
    row = C.binary_metrics(preds).collect()[0]
    assert math.isclose(row["precision"], 0.714286, abs_tol=1e-6)
    assert math.isclose(row["recall"], 0.625)
    assert math.isclose(row["f1"], 0.666667, abs_tol=1e-6)


def test_retention(spark):
    m = spark.createDataFrame([("trained_on_synthetic", 0.375, 1.0, 1.0), ("trained_on_real", 0.5, 1.0, 1.0)], "model_name string, f1 double, precision double, recall double")
    row = C.metric_retention(m).collect()[0]
    assert row["f1_retention"] == 75.0 and row["f1_gap"] == 0.125 and row["f1_gap_pct"] == 25.0
    verdict = spark.range(1).select(joint_verdict(F.lit(0.9), F.lit(row["f1_retention"])).alias("v")).collect()[0]["v"]
    assert verdict == "GOOD"


def test_divide_first_retention_is_below_threshold(spark):
    m = spark.createDataFrame([("trained_on_synthetic", 0.6, 1.0, 1.0), ("trained_on_real", 0.8, 1.0, 1.0)], "model_name string, f1 double, precision double, recall double")
    row = C.metric_retention(m).collect()[0]
    assert row["f1_retention"] == 74.99999999999999
    verdict = spark.range(1).select(joint_verdict(F.lit(0.9), F.lit(row["f1_retention"])).alias("v")).collect()[0]["v"]
    assert verdict == "ACCEPTABLE"


@pytest.mark.parametrize(
    "score,expected",
    [(0.9, "EXCELLENT"), (0.8999999, "GOOD"), (0.8, "GOOD"), (0.7, "ACCEPTABLE"), (0.6999, "NEEDS IMPROVEMENT"), (None, "NEEDS IMPROVEMENT")],
)
def test_quality_grade_boundaries(spark, score, expected):
    got = spark.range(1).select(grade(F.lit(score).cast("double"), QUALITY_THRESHOLDS).alias("g")).collect()[0]["g"]
    assert got == expected


@pytest.mark.parametrize("value,expected", [(90.0, "EXCELLENT"), (80.0, "GOOD"), (70.0, "ACCEPTABLE"), (69.99, "NEEDS IMPROVEMENT"), (None, "NEEDS IMPROVEMENT")])
def test_retention_grade_boundaries(spark, value, expected):
    got = spark.range(1).select(grade(F.lit(value).cast("double"), RETENTION_THRESHOLDS).alias("g")).collect()[0]["g"]
    assert got == expected


@pytest.mark.parametrize(
    "q,r,expected",
    [(0.85, 85.0, "EXCELLENT"), (0.85, 84.9, "GOOD"), (0.75, 75.0, "GOOD"), (0.65, 65.0, "ACCEPTABLE"), (0.64, 99.0, "NEEDS IMPROVEMENT"), (None, 99.0, "NEEDS IMPROVEMENT")],
)
def test_verdict_boundaries(spark, q, r, expected):
    got = spark.range(1).select(joint_verdict(F.lit(q).cast("double"), F.lit(r).cast("double")).alias("v")).collect()[0]["v"]
    assert got == expected


def test_scores_against_itself_and_empty_side(spark, sf001):
    from twinrows.plans import jobs

    real = jobs.real_table(spark, sf001)
    row = Q.quality_report(real, real).collect()[0]
    assert math.isclose(row["overall_quality"], 1.0)
    empty = real.filter(F.lit(False))
    rows = Q.ks_complement(real, empty).collect()
    assert len(rows) == 30 and all(r["score"] is None for r in rows)
