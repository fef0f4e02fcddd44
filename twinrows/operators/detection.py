"""How well a classifier tells synthetic rows from real ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.functions.columns import clean_missing, col
from twinrows.operators.classify import fit_many, predict
from twinrows.operators.thresholds import area_under_curve
from twinrows.schemas import LABEL, NUMERIC_COLUMNS
from twinrows.session import scratch_path
from twinrows.sources import read_table, write_table

TREES = {"maxIter": 5, "maxDepth": 4, "stepSize": 0.3, "lossType": "logistic", "seed": 42, "maxBins": 32}
COLUMNS = (*NUMERIC_COLUMNS, LABEL)
# Stands for a missing number, which the trees can then split off.
MISSING = -1e9
FOLDS = 2


def _side(rows: DataFrame, key: str, made: int, *keep: str) -> DataFrame:
    numbers = [F.coalesce(col(c).cast("double"), F.lit(MISSING)).alias(c) for c in COLUMNS]
    fold = F.pmod(F.xxhash64(F.lit(made), key), F.lit(FOLDS)).alias("fold")
    luck = F.pmod(F.xxhash64(key, F.lit(made)), F.lit(10**6)).alias("luck")
    return clean_missing(rows).select(*keep, F.col(key).alias("row_id"), F.lit(made).alias("made"), fold, luck, *numbers, "entry_mode")


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder, as every model reads them several times."""
    path = scratch_path(rows.sparkSession, "detection")
    write_table(rows, path)
    return read_table(rows.sparkSession, path)


def detection_score(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """``run_id``, ``n_real``, ``n_synth``, ``auc`` and ``score`` (1: not to be told apart, 0: always) of each run.

    Rows are dealt into two folds by their id, and each is scored by a model
    that learned from the other fold. For learning, the larger side is thinned
    out to the size of the smaller one; all rows are scored. Repeated real
    transactions count once. A run of one row has no score.
    """
    real = _stored(_side(real.dropDuplicates(["txn_id"]), "txn_id", 0))
    synthetic = _stored(_side(synthetic, "synth_id", 1, "run_id"))
    n_real = real.count()
    sizes = {r["run_id"]: r["count"] for r in synthetic.groupBy("run_id").count().collect()}
    sides = {run: real.unionByName(synthetic.where(F.col("run_id") == run).drop("run_id")) for run in sizes}
    trainings = {}
    for run, size in sizes.items():
        share = F.when(F.col("made") == 1, F.lit(n_real / size)).otherwise(F.lit(size / max(n_real, 1)))
        for fold in range(FOLDS):
            trainings[run, fold] = sides[run].where((F.col("fold") != fold) & (F.col("luck") < share * 10**6))
    models = fit_many(trainings, label="made", numeric=COLUMNS, params=TREES)
    scored = [real.sparkSession.createDataFrame([], "run_id long, actual int, score double")]
    for (run, fold), model in models.items():
        rows = sides[run].where(F.col("fold") == fold)
        # Without rows of both kinds to learn from, all rows look alike.
        guessed = predict(model, rows, "row_id", "made", COLUMNS) if model else rows.select(F.col("made").alias("actual"), F.lit(0.5).alias("probability"))
        scored.append(guessed.select(F.lit(run).cast("long").alias("run_id"), "actual", F.col("probability").alias("score")))
    areas = area_under_curve(reduce(DataFrame.union, scored), F.col("actual") == 1, "run_id")
    counts = real.sparkSession.createDataFrame([(run, n_real, size) for run, size in sizes.items()], "run_id long, n_real long, n_synth long")
    auc = F.when(F.col("n_synth") > 1, F.col("auc"))
    return counts.join(areas, "run_id", "left").select("run_id", "n_real", "n_synth", auc.alias("auc"), (1 - 2 * F.greatest(auc - 0.5, F.when(auc.isNotNull(), 0.0))).alias("score"))
