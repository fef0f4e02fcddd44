"""Seeded, stratified train/test split with exact per-class quotas, and class weights.

Rows are ranked within their class by a seeded hash of the key, so the split
depends on neither partitioning nor file order. Counts of hash slices show in
which slice a class reaches its quota; only that slice is sorted, and all other
rows are decided while they are read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.columns import col, literal_map, safe_ratio
from twinrows.schemas import FRAUD_LABEL, LABEL


# Slices: the top 20 bits of the 64-bit hash.
HASH_SLICE_SHIFT = 44


def split_quotas(class_counts: dict[int, int], test_size: float = 0.25) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(test_size * n), leftovers by largest remainder, ties to the lower class."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(test_size * n - 1e-12)
    raw = {c: k * n_test / n for c, k in class_counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in raw.items()}
    left = n_test - sum(quotas.values())
    for c in sorted(raw, key=lambda c: (-(raw[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str = LABEL, key: str = "txn_id", test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Every labelled row with a ``split`` column, 'train' or 'test', and exact per-class test counts.

    Repeated rows stay separate rows; copies of one key are interchangeable,
    so which copy lands where does not change the result.
    """
    labelled = df.filter(col(label).isNotNull())
    counts = {int(r[0]): int(r[1]) for r in labelled.groupBy(col(label)).count().collect()}
    quotas = split_quotas(counts, test_size)
    hashed = F.xxhash64(F.lit(seed), col(key))
    slice_ = F.shiftright(hashed, HASH_SLICE_SHIFT)
    sizes = labelled.groupBy(col(label).alias("_c"), slice_.alias("_slice")).agg(F.count("*").alias("_n"))
    upto = sizes.withColumn("_upto", F.sum("_n").over(Window.partitionBy("_c").orderBy("_slice")))
    quota = F.element_at(literal_map(quotas), F.col("_c")) if quotas else F.lit(0)
    # The slice of each class in which its quota is reached; earlier slices are test rows, later ones training rows.
    border = upto.filter(F.col("_upto") >= quota).groupBy("_c").agg(F.min_by(F.struct("_slice", (quota - F.col("_upto") + F.col("_n")).alias("_wanted")), "_slice").alias("_b"))
    borders = {int(r["_c"]): r["_b"] for r in border.collect()}
    if not borders:
        return labelled.withColumn("split", F.lit("train"))
    last = F.element_at(literal_map({c: int(b["_slice"]) for c, b in borders.items()}), col(label))
    wanted = F.element_at(literal_map({c: int(b["_wanted"]) for c, b in borders.items()}), col(label))
    sure = labelled.filter(slice_ != last).withColumn("split", F.when(slice_ < last, F.lit("test")).otherwise(F.lit("train")))
    place = F.row_number().over(Window.partitionBy(col(label)).orderBy(hashed, col(key)))
    ranked = labelled.filter(slice_ == last).withColumn("_place", place)
    return sure.unionByName(ranked.withColumn("split", F.when(F.col("_place") <= wanted, F.lit("test")).otherwise(F.lit("train"))).drop("_place"))


def split_summary(synthetic: DataFrame, split: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and fraud percentage of the synthetic training set and the real train and test sets."""
    syn = synthetic.filter(col(label).isNotNull()).select(F.lit("synthetic").alias("set_name"), col(label).alias("_y"))
    real = split.select(F.col("split").alias("set_name"), col(label).alias("_y"))
    agg = syn.unionByName(real).groupBy("set_name").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_y") == FRAUD_LABEL).alias("_f"))
    names = real.sparkSession.range(1).select(F.explode(F.array(F.lit("synthetic"), F.lit("train"), F.lit("test"))).alias("set_name"))
    out = names.join(agg, "set_name", "left").select(
        "set_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), (F.lit(100.0) * safe_ratio(F.col("_f"), F.col("n"))).alias("fraud_pct")
    )
    order = F.when(F.col("set_name") == "synthetic", 0).when(F.col("set_name") == "train", 1).otherwise(2)
    return out.orderBy(order)


def with_class_weights(df: DataFrame, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """Add ``weight``: legitimate/fraud row ratio on fraud rows, 1.0 otherwise, NULL without fraud rows."""
    counts = df.agg(F.count_if(col(label) == 0).alias("n0"), F.count_if(col(label) == FRAUD_LABEL).alias("n1")).collect()[0]
    ratio = counts["n0"] / counts["n1"] if counts["n1"] else None
    if ratio is None:
        return df.withColumn(weight, F.lit(None).cast("double"))
    return df.withColumn(weight, F.when(col(label) == FRAUD_LABEL, F.lit(float(ratio))).otherwise(F.lit(1.0)))
