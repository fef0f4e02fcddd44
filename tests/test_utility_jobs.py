"""Laws of the classifier jobs, request serving and the comparison outputs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from twinrows.operators import boosting
from twinrows.operators import classify as C
from twinrows.operators import split as SP
from twinrows.plans import jobs, pipelines
from twinrows.plans.pipelines import run_comparison, serve_sample_requests
from twinrows.sources import load_table


@pytest.fixture(scope="module")
def test_rows(spark, sf0001):
    split = SP.stratified_split(jobs.real_table(spark, sf0001))
    test = split.filter("split = 'test'")
    return test.count(), test.filter("Class = 1").count()


def test_tstr_counts_follow_the_split(spark, sf0001, test_rows):
    n_test, n_pos = test_rows
    rows = {r["model_name"]: r for r in jobs.tstr(spark, sf0001, run_id=7003).collect()}
    assert set(rows) == {"trained_on_synthetic", "trained_on_real"}
    for r in rows.values():
        assert r["tp"] + r["fn"] == n_pos
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == n_test
        assert 0.0 <= r["f1"] <= 1.0


def test_single_class_run_gets_null_scores(spark, sf0001):
    rows = {r["model_name"]: r for r in jobs.tstr(spark, sf0001, run_id=7001).collect()}
    assert rows["trained_on_synthetic"]["f1"] is None
    assert rows["trained_on_real"]["f1"] is not None


def test_predict_labels_rows(spark, sf0001, test_rows):
    out = jobs.predict_labels(spark, sf0001).cache()
    assert out.count() == test_rows[0]
    assert out.filter("probability < 0 or probability > 1 or predicted not in (0, 1)").count() == 0
    assert out.filter("(probability >= 0.5) <> (predicted = 1)").count() == 0


def test_one_class_training_is_an_error(spark, sf0001):
    from twinrows.operators.classify import train_classifier

    with pytest.raises(ValueError):
        train_classifier(jobs.real_table(spark, sf0001).filter("Class = 0"))


def test_requests_are_served_or_rejected(spark, sf0001, tmp_path):
    out = str(tmp_path / "requests")
    status = serve_sample_requests(
        spark,
        jobs.real_table(spark, sf0001),
        load_table(spark, sf0001, "sample_requests"),
        load_table(spark, sf0001, "synth_runs"),
        out,
    )
    reqs = {r["request_id"]: r for r in load_table(spark, sf0001, "sample_requests").collect()}
    runs = {r["run_id"]: r["status"] for r in load_table(spark, sf0001, "synth_runs").collect()}
    rows = spark.read.parquet(f"{out}/rows")
    written = {r[0]: r[1] for r in rows.groupBy("request_id").count().collect()}
    for s in status.collect():
        q = reqs[s["request_id"]]
        if runs.get(q["run_id"]) != "finished" or (q["amount_min"] is not None and q["amount_max"] is not None and q["amount_min"] > q["amount_max"]):
            assert s["status"] == "rejected"
        if s["status"] == "rejected":
            assert s["n_rows"] == 0 and s["request_id"] not in written
            continue
        assert s["n_rows"] == q["num_rows"] == written.get(s["request_id"], 0)
        mine = rows.filter(F.col("request_id") == s["request_id"])
        if q["class_label"] is not None:
            assert mine.filter(F.col("Class") != q["class_label"]).count() == 0
        if q["amount_min"] is not None:
            assert mine.filter(F.col("Amount").isNull() | (F.col("Amount") < q["amount_min"])).count() == 0
        if q["amount_max"] is not None:
            assert mine.filter(F.col("Amount").isNull() | (F.col("Amount") > q["amount_max"])).count() == 0


def test_comparison_writes_its_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "cmp")
    result = run_comparison(jobs.real_table(spark, sf0001), jobs.synthetic_run(spark, sf0001), out)
    assert [r["column_name"] for r in result.summary.collect()] == ["Amount", "Time", "Class"]
    for name in ("densities", "classes", "summary"):
        assert os.path.isdir(os.path.join(out, name))
    assert spark.read.parquet(f"{out}/densities").select("column_name").distinct().count() == 5
    assert result.chosen.count() == 5


def test_any_number_of_entry_modes_trains(spark, sf0001):
    # Made up for the test: 40 entry modes.
    rows = jobs.real_table(spark, sf0001).where("Class is not null").withColumn("entry_mode", F.concat(F.lit("mode "), F.col("txn_id") % 40))
    rows = rows.withColumn("Class", (F.col("txn_id") % 5 == 0).cast("int"))
    model = C.train_classifier(rows, params={"maxIter": 3, "maxDepth": 3, "maxBins": 32, "seed": 42})
    unseen = rows.withColumn("entry_mode", F.lit("never seen"))
    assert C.predict(model, unseen).where("predicted in (0, 1)").count() == rows.count()


def test_boosting_reads_equal_parts_one_for_each_core(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    uneven = spark.range(0, 4000, 1, 1).union(spark.range(0, 40, 1, 39))
    parts = [len(rows) for rows in C._evenly_spread(uneven).rdd.glom().collect()]
    assert len(parts) == cores and sum(parts) == 4040 and max(parts) - min(parts) <= 40
    monkeypatch.setattr(C, "PART_ROWS", 500)
    assert C._evenly_spread(uneven).rdd.getNumPartitions() * 500 >= 4040


def test_holdout_fits_on_rows_that_are_kept(spark, sf0001, tmp_path, monkeypatch):
    seen = []

    def stop(spark, path, rows, seed):
        seen.append(rows._jdf.queryExecution().withCachedData().toString())
        raise InterruptedError

    monkeypatch.setattr(pipelines, "saved_synthesizer", stop)
    with pytest.raises(InterruptedError):
        jobs.holdout_synthesis(spark, sf0001, n=10, out_dir=str(tmp_path))
    assert "InMemoryRelation" in seen[0]


def test_classifiers_fitted_together_equal_those_fitted_alone(spark):
    # Made up for the test: label 1 where exactly one of two numbers is positive, with missing numbers.
    rng = random.Random(5)
    rows = [(x := rng.uniform(-1, 1), y := rng.uniform(-1, 1), "a", int((x > 0) != (y > 0))) for _ in range(3000)]
    table = spark.createDataFrame([*rows, (None, float("nan"), None, 1)], "x double, y double, entry_mode string, Class int").repartition(5).cache()
    few = {"numeric": ["x", "y"], "params": {"maxIter": 12, "maxDepth": 3, "stepSize": 0.3}}
    swapped = table.withColumn("Class", 1 - F.col("Class"))
    both = C.fit_many({"as is": table, "swapped": swapped, "one class": table.where("Class = 1")}, **few)
    assert both["one class"] is None
    alone = C.train_classifier(swapped, **few)
    for own, other in zip(both["swapped"].trees.trees, alone.trees.trees):
        assert (own.feature == other.feature).all() and (own.cut == other.cut).all() and (own.leaves == other.leaves).all()
    for name, rows in (("as is", table), ("swapped", swapped)):
        found = C.predict(both[name], rows.withColumn("txn_id", F.lit(1)), numeric=["x", "y"])
        assert found.where("predicted = actual").count() >= 0.95 * 3001


def test_below_the_root_only_the_smaller_sides_are_added_up(spark, monkeypatch):
    # Made up for the test: one row in ten has label 1, mostly those with a large x.
    rng = random.Random(6)
    rows = [(x := rng.random(), rng.random(), "a", int(x + rng.gauss(0, 0.05) > 0.9)) for _ in range(4000)]
    table = spark.createDataFrame(rows, "x double, y double, entry_mode string, Class int")
    added, sums = [], boosting._sums

    def watched(blocks, trees, smaller, depth, n_bins):
        found = sums(blocks, trees, smaller, depth, n_bins)
        added.append((depth, found[0][2, :, 0].sum()))
        return found

    monkeypatch.setattr(boosting, "_sums", watched)
    model = C.train_classifier(table, numeric=["x", "y"], params={"maxIter": 2, "maxDepth": 4})
    assert [depth for depth, _ in added] == [0, 1, 2, 3] * 2
    assert all(n == 4000 if depth == 0 else 0 < n <= 2000 for depth, n in added)
    found = C.predict(model, table.withColumn("txn_id", F.lit(1)), numeric=["x", "y"])
    assert found.where("predicted = actual").count() >= 0.9 * 4000
