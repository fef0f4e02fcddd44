"""Counts at every score threshold: precision-recall curves and the area under the ROC curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.columns import ratio_or_zero, safe_ratio
from twinrows.plans.layout import value_bin


def flagged_counts(scored: DataFrame, positive: Column, by: str) -> DataFrame:
    """What is flagged at each distinct ``score`` of each group when that score and all higher ones are.

    Result: ``by``, ``threshold``, ``pos`` and ``neg`` (rows with just this
    score), ``tp`` and ``fp`` (rows flagged), ``positives`` and ``negatives``
    (all rows). Scores are sorted inside fixed bins of values; the counts of
    higher bins are added, so no task sorts a whole group.
    """
    points = scored.groupBy(by, F.col("score").alias("threshold")).agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    points = points.withColumn("_bin", value_bin(F.col("threshold")))
    higher = Window.partitionBy(by).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(by)
    bins = points.groupBy(by, "_bin").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    bins = bins.select(
        by,
        "_bin",
        F.coalesce(F.sum("_pos").over(higher), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum("_neg").over(higher), F.lit(0)).alias("_fp"),
        F.sum("_pos").over(group).alias("positives"),
        F.sum("_neg").over(group).alias("negatives"),
    )
    inside = Window.partitionBy(by, "_bin").orderBy(F.desc("threshold"))
    tp, fp = F.sum("pos").over(inside) + F.col("_tp"), F.sum("neg").over(inside) + F.col("_fp")
    return points.join(bins, [by, "_bin"]).select(by, "threshold", "pos", "neg", tp.alias("tp"), fp.alias("fp"), "positives", "negatives")


def precision_recall_curve(predictions: DataFrame, by: str = "model_name") -> DataFrame:
    """Counts, precision, recall and F1 of each model at each of its scores, with its average precision.

    Rows without a known label or a score are not used. Any label other than 1
    is negative; a zero denominator gives 0.
    """
    known = predictions.where(F.col("actual").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
    counts = flagged_counts(known, F.col("actual") == 1, by)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("positives") - F.col("tp")
    precision = ratio_or_zero(tp, tp + fp)
    # The recall gained at a threshold is the share of positives with just that score.
    average = counts.groupBy(by).agg(F.sum(precision * ratio_or_zero(F.col("pos"), F.col("positives"))).alias("average_precision"))
    return counts.join(average, by).select(
        by,
        "threshold",
        "tp",
        "fp",
        fn.alias("fn"),
        precision.alias("precision"),
        ratio_or_zero(tp, F.col("positives")).alias("recall"),
        ratio_or_zero(2 * tp, tp + fp + F.col("positives")).alias("f1"),
        "average_precision",
    )


def area_under_curve(scored: DataFrame, positive: Column, by: str) -> DataFrame:
    """``by`` and ``auc``: how often a random positive row outscores a random negative one, ties counting half."""
    counts = flagged_counts(scored, positive, by)
    lower = F.col("negatives") - F.col("fp") + F.col("neg") / 2
    pairs = F.max("positives").cast("double") * F.max("negatives")
    return counts.groupBy(by).agg(safe_ratio(F.sum(F.col("pos") * lower), F.nullif(pairs, F.lit(0.0))).alias("auc"))
