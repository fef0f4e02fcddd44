"""Fraud classifiers and their metrics: the train-on-synthetic, test-on-real check.

The learner is gradient-boosted trees (100 trees, depth 6, step 0.1, logistic
loss), fraud rows weighted by the legitimate-to-fraud ratio of the training rows. Missing numbers are imputed with training medians and
the entry mode becomes its frequency rank, with NULL and unseen values last,
both fitted on the training rows only.

Metrics are aggregates over (actual, predicted) counts; a zero denominator
gives 0, as is usual for classification reports.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.functions.columns import RETENTION_THRESHOLDS, clean_missing, col, grade, ratio_or_zero, safe_ratio
from twinrows.operators.boosting import BoostedTrees, bin_edges, boost
from twinrows.operators.split import with_class_weights
from twinrows.schemas import LABEL, NUMERIC_COLUMNS

# Boosted-tree settings of the utility check.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "lossType": "logistic", "seed": 42, "maxBins": 32}
# Most training rows in one part.
PART_ROWS = 2_000_000
REAL_MODEL = "trained_on_real"
SYNTHETIC_MODEL = "trained_on_synthetic"


class Classifier(NamedTuple):
    """Fitted preparation of the features, their names in the order of training, and the trees."""

    preparation: PipelineModel
    features: list[str]
    trees: BoostedTrees


def _features(df: DataFrame, numeric: Sequence[str], category: str, label: str) -> DataFrame:
    cleaned = clean_missing(df.select(*[col(c).cast("double").alias(c) for c in numeric], col(category).alias("_cat"), col(label).cast("double").alias("_label")))
    return cleaned


def has_both_classes(rows: DataFrame, label: str = LABEL) -> bool:
    """Whether the labelled rows hold more than one class."""
    least, most = rows.agg(F.min(col(label)), F.max(col(label))).collect()[0]
    return least != most


def train_classifier(
    train: DataFrame,
    label: str = LABEL,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    category: str = "entry_mode",
    params: dict | None = None,
) -> Classifier:
    """Fit the weighted boosted-tree classifier; one-class training data is an error.

    Nothing is drawn at random, so a seed among ``params`` changes nothing.
    """
    model = fit_many({"": train}, label=label, numeric=numeric, category=category, params=params)[""]
    if model is None:
        raise ValueError("training rows hold a single class; a classifier needs both")
    return model


def _prepared(train: DataFrame, label: str, numeric: Sequence[str], category: str, n_bins: int) -> tuple | None:
    """The fitted preparation, its feature names, the training points and their bin edges; None for rows of a single class."""
    labelled = train.filter(col(label).isNotNull())
    if not has_both_classes(labelled, label):
        return None
    data = with_class_weights(_features(labelled, numeric, category, label), "_label", "_w")
    imputed = [f"_imp_{i}" for i in range(len(numeric))]
    stages = [
        Imputer(inputCols=list(numeric), outputCols=imputed, strategy="median"),
        # The trees split ranks like any number, however many there are.
        StringIndexer(inputCol="_cat", outputCol="_cat_rank", handleInvalid="keep", stringOrderType="frequencyDesc"),
    ]
    preparation = Pipeline(stages=stages).fit(data)
    features = [*imputed, "_cat_rank"]
    points = preparation.transform(data).select(*features, "_label", "_w")
    return preparation, features, points, bin_edges(points, features, n_bins)


def _evenly_spread(rows: DataFrame) -> DataFrame:
    """The rows in equal parts, one for each core unless that makes them large.

    Boosting passes over its rows hundreds of times, and every pass waits for its
    largest part and pays for each small one.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, math.ceil(rows.count() / (cores * PART_ROWS))))


def predict(model: Classifier, rows: DataFrame, key: str = "txn_id", label: str = LABEL, numeric: Sequence[str] = tuple(NUMERIC_COLUMNS), category: str = "entry_mode") -> DataFrame:
    """(key, actual, probability, predicted) with predicted = 1 when the fraud probability is >= 0.5."""
    feats = clean_missing(rows.select(col(key).alias("_key"), *[col(c).cast("double").alias(c) for c in numeric], col(category).alias("_cat"), col(label).alias("_actual")))
    found = model.trees.probability([F.col(c) for c in model.features])
    scored = model.preparation.transform(feats).withColumn("_prob", found)
    prob = F.col("_prob")
    return scored.select(
        F.col("_key").alias(key),
        F.col("_actual").cast("int").alias("actual"),
        prob.alias("probability"),
        F.when(prob >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


def fit_many(
    trainings: dict,
    label: str = LABEL,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    category: str = "entry_mode",
    params: dict | None = None,
) -> dict:
    """Fit several classifiers in the same passes over their rows; None for rows of a single class."""
    if not trainings:
        return {}
    settings = GBT_PARAMS | (params or {})
    with ThreadPoolExecutor(max_workers=min(4, len(trainings))) as pool:
        prepared = dict(zip(trainings, pool.map(lambda rows: _prepared(rows, label, numeric, category, settings["maxBins"]), trainings.values())))
    able = {name: found for name, found in prepared.items() if found is not None}
    models = dict.fromkeys(trainings)
    if able:
        points = reduce(DataFrame.union, [found[2].withColumn("_model", F.lit(n)) for n, found in enumerate(able.values())])
        boosted = boost(_evenly_spread(points), [found[3] for found in able.values()], settings["maxIter"], settings["maxDepth"], settings["stepSize"])
        models |= {name: Classifier(*found[:2], trees) for (name, found), trees in zip(able.items(), boosted)}
    return models


# ---------------------------------------------------------------- metrics


def dedupe_predictions(predictions: DataFrame) -> DataFrame:
    """Rows with a known actual label, one per (model_name, txn_id)."""
    return predictions.filter(F.col("actual").isNotNull()).dropDuplicates(["model_name", "txn_id"])


def confusion_counts(predictions: DataFrame, by: str = "model_name") -> DataFrame:
    """(by, tp, fp, fn, tn) per model."""
    a, p = F.col("actual"), F.col("predicted")
    return predictions.groupBy(col(by)).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def confusion_matrix(predictions: DataFrame, by: str = "model_name") -> DataFrame:
    """(model_name, actual, predicted, n) for the four 0/1 pairs, zero-filled."""
    counts = confusion_counts(predictions, by)
    cells = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n")) for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    )
    out = counts.select(col(by), F.inline(cells))
    return out.select(col(by), F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")).orderBy(by, "actual", "predicted")


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add precision, recall and f1 of the fraud class to (tp, fp, fn, tn) columns."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(predictions: DataFrame, by: str = "model_name") -> DataFrame:
    """(model_name, tp, fp, fn, tn, precision, recall, f1) per model."""
    counts = confusion_counts(predictions, by)
    out = metrics_from_counts(counts.select(col(by), *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]))
    return out.orderBy(by)


def classification_report(predictions: DataFrame, by: str = "model_name") -> DataFrame:
    """Per-class precision, recall, f1 and support, accuracy, macro and weighted averages."""
    c = confusion_counts(predictions, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn

    def f1(p, r):
        return ratio_or_zero(2 * p * r, p + r)

    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = safe_ratio(s1, total), safe_ratio(s0, total)
    rows = F.array(
        F.struct(F.lit("Legitimate").alias("row_label"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"), s0.cast("long").alias("support"), F.lit(0).alias("_o")),
        F.struct(F.lit("Fraud").alias("row_label"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"), s1.cast("long").alias("support"), F.lit(1).alias("_o")),
        F.struct(
            F.lit("accuracy").alias("row_label"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            ratio_or_zero(tp + tn, total).alias("f1"),
            total.cast("long").alias("support"),
            F.lit(2).alias("_o"),
        ),
        F.struct(
            F.lit("macro avg").alias("row_label"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"),
            total.cast("long").alias("support"),
            F.lit(3).alias("_o"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_label"),
            F.coalesce(p0 * w0 + p1 * w1, F.lit(0.0)).alias("precision"),
            F.coalesce(r0 * w0 + r1 * w1, F.lit(0.0)).alias("recall"),
            F.coalesce(f1(p0, r0) * w0 + f1(p1, r1) * w1, F.lit(0.0)).alias("f1"),
            total.cast("long").alias("support"),
            F.lit(4).alias("_o"),
        ),
    )
    return c.select(col(by), F.inline(rows)).orderBy(by, "_o").drop("_o")


def metric_retention(metrics: DataFrame, real: str = REAL_MODEL, synthetic: str = SYNTHETIC_MODEL, by: str = "model_name") -> DataFrame:
    """One row: how much of the real-trained model's f1, precision and recall the synthetic-trained one keeps."""
    m = metrics.groupBy().agg(
        *[F.max(F.when(col(by) == real, F.col(x))).alias(f"real_{x}") for x in ("f1", "precision", "recall")],
        *[F.max(F.when(col(by) == synthetic, F.col(x))).alias(f"synthetic_{x}") for x in ("f1", "precision", "recall")],
    )
    return retention_columns(m)


def retention_columns(m: DataFrame) -> DataFrame:
    """Retention and gap columns from real_/synthetic_ f1, precision and recall columns (divide first, uncapped)."""

    def keep(x: str):
        return safe_ratio(F.col(f"synthetic_{x}"), F.when(F.col(f"real_{x}") != 0, F.col(f"real_{x}"))) * F.lit(100.0)

    gap = F.col("real_f1") - F.col("synthetic_f1")
    return m.select(
        "real_f1",
        "synthetic_f1",
        keep("f1").alias("f1_retention"),
        keep("precision").alias("precision_retention"),
        keep("recall").alias("recall_retention"),
        gap.alias("f1_gap"),
        (safe_ratio(gap, F.when(F.col("real_f1") != 0, F.col("real_f1"))) * F.lit(100.0)).alias("f1_gap_pct"),
    )


def retention_grade(retention: DataFrame) -> DataFrame:
    """(f1_retention, grade) graded at 90 / 80 / 70 percent."""
    return retention.select("f1_retention", grade(F.col("f1_retention"), RETENTION_THRESHOLDS).alias("grade"))


def scored_counts(predictions: DataFrame, model_name: str) -> DataFrame:
    """tp/fp/fn/tn and metrics of one model's predictions, tagged with its name."""
    counts = confusion_counts(predictions.withColumn("model_name", F.lit(model_name)))
    return metrics_from_counts(counts.select("model_name", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]))

