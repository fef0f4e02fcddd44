"""Detecting synthetic rows, converged modes, and importing CSV files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from twinrows.operators.detection import detection_score
from twinrows.operators.modes import fit_modes
from twinrows.plans import jobs
from twinrows.schemas import SHARED_COLUMNS, SYNTH_TXN
from twinrows.sources import read_csv_table


def test_impossible_rows_are_detected_and_real_ones_are_not(spark, sf001):
    real = jobs.real_table(spark, sf001)
    drawn = real.dropDuplicates(["txn_id"]).where(F.xxhash64("txn_id") % 4 == 0).limit(600)
    as_run = lambda rows, run: rows.select(F.col("txn_id").alias("synth_id"), F.lit(run).cast("long").alias("run_id"), *SHARED_COLUMNS)
    far = as_run(drawn, 2).withColumn("Amount", F.rand(1) + 10**7)
    found = {r["run_id"]: r for r in detection_score(real, as_run(drawn, 1).union(far).union(as_run(drawn.limit(1), 3)).select(*SYNTH_TXN.names)).collect()}
    assert found[1]["auc"] <= 0.6 and found[2]["auc"] >= 0.99
    assert (found[3]["n_synth"], found[3]["auc"], found[3]["score"]) == (1, None, None)


def test_one_more_round_on_the_rows_gains_nothing(spark):
    rng = np.random.default_rng(5)
    values = np.r_[rng.normal(3, 1, 3000), rng.normal(40, 5, 2000)]
    rows = spark.createDataFrame([(float(v), 0) for v in values], "V1 double, Class int")
    modes = fit_modes(rows, ["V1"]).toPandas()

    def densities(w, mu, sd):
        return w * np.exp(-0.5 * ((values[:, None] - mu) / sd) ** 2) / sd / np.sqrt(2 * np.pi)

    before = densities(*(modes[c].to_numpy() for c in ("weight", "mean", "sd")))
    share = before / before.sum(1, keepdims=True)
    size = share.sum(0)
    mean = share.T @ values / size
    after = densities(size / len(values), mean, np.sqrt((share * (values[:, None] - mean) ** 2).sum(0) / size))
    assert abs(np.log(before.sum(1)).mean() - modes["loglik"][0]) < 1e-9
    assert len(modes) >= 2 and np.log(after.sum(1)).mean() - np.log(before.sum(1)).mean() < 1e-6


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('b,extra,a\n" x, ""y""\n\\",1,7\n"",2,\\N\n')
    schema = "a int, b string"
    typed = spark.createDataFrame([], schema).schema
    assert [tuple(r) for r in read_csv_table(spark, str(path), typed).collect()] == [(7, ' x, "y"\n\\'), (None, "")]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv_table(spark, str(path), spark.createDataFrame([], "a int, c string").schema)
    with pytest.raises(Exception, match="(?i)malformed|cannot"):
        read_csv_table(spark, str(path), spark.createDataFrame([], "a int, b int").schema).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_table(spark, str(tmp_path / "none.csv"), typed)
