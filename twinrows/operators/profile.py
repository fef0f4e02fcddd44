"""Profiles of the real and synthetic tables: class shares, variances, summaries.

All of these are a single pass (or one union pass for two sides) with
map-side partial aggregation; the grouped results are bounded by the number
of classes, columns or runs, so the small windows over them never hold rows
that grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.columns import class_name, col, nan_to_null, safe_ratio
from twinrows.schemas import FRAUD_LABEL, LABEL, NUMERIC_COLUMNS, SHARED_COLUMNS

REAL = "real"
SYNTH = "synthetic"


def class_distribution(df: DataFrame, label: str = LABEL, by: Sequence[str] = ()) -> DataFrame:
    """Rows and percentage of all rows per non-NULL label value, ordered by label.

    The denominator counts rows with a NULL label too, so percentages can sum
    to less than 100. ``by`` adds grouping columns (for example a run id).
    """
    keys = list(by)
    counts = df.groupBy(*[col(k) for k in keys], col(label).alias(LABEL)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys)) if keys else F.sum("n").over(Window.partitionBy())
    out = counts.select(
        *keys,
        F.col(LABEL).cast("int").alias(LABEL),
        class_name(F.col(LABEL)).alias("class_name"),
        F.col("n").cast("long").alias("n"),
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
    ).filter(F.col(LABEL).isNotNull())
    return out.orderBy(*keys, LABEL)


def imbalance_summary(df: DataFrame, label: str = LABEL, by: Sequence[str] = ()) -> DataFrame:
    """Imbalance ratio legitimate/fraud and fraud percentage, only for exactly two classes."""
    keys = list(by)
    lab = col(label)
    agg = df.groupBy(*[col(k) for k in keys]).agg(
        F.count_distinct(lab).alias("n_classes"),
        F.count_if(lab == 0).alias("n_legit"),
        F.count_if(lab == FRAUD_LABEL).alias("n_fraud"),
        F.count(F.lit(1)).alias("n_all"),
    )
    two = F.col("n_classes") == 2
    out = agg.select(
        *keys,
        F.col("n_classes").cast("long").alias("n_classes"),
        F.col("n_legit").cast("long").alias("n_legit"),
        F.col("n_fraud").cast("long").alias("n_fraud"),
        F.when(two, safe_ratio(F.col("n_legit"), F.col("n_fraud"))).alias("imbalance_ratio"),
        F.when(two, F.lit(100.0) * safe_ratio(F.col("n_fraud"), F.col("n_all"))).alias("fraud_pct"),
    )
    return out.orderBy(*keys) if keys else out


def _tag(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    return df.select(F.lit(side).alias("side"), *[col(c) for c in columns])


def compare_classes(real: DataFrame, synth: DataFrame, label: str = LABEL) -> DataFrame:
    """Real and synthetic rows and percentages per label value, side by side, zero-filled."""
    both = _tag(real, REAL, [label]).unionByName(_tag(synth, SYNTH, [label]))
    counts = both.groupBy(col(label).alias(LABEL)).agg(
        F.count_if(F.col("side") == REAL).alias("real_n"), F.count_if(F.col("side") == SYNTH).alias("synth_n")
    )
    whole = Window.partitionBy()
    real_total = F.sum("real_n").over(whole)
    synth_total = F.sum("synth_n").over(whole)
    out = counts.select(
        F.col(LABEL).cast("int").alias(LABEL),
        class_name(F.col(LABEL)).alias("class_name"),
        F.col("real_n").cast("long").alias("real_n"),
        F.col("synth_n").cast("long").alias("synth_n"),
        (F.lit(100.0) * safe_ratio(F.col("real_n"), real_total)).alias("real_pct"),
        (F.lit(100.0) * safe_ratio(F.col("synth_n"), synth_total)).alias("synth_pct"),
    ).filter(F.col(LABEL).isNotNull())
    return out.orderBy(LABEL)


def positive_rate_gap(real: DataFrame, synth: DataFrame, label: str = LABEL) -> DataFrame:
    """Fraud percentage of each side (NULL labels in the totals) and their absolute gap."""
    both = _tag(real, REAL, [label]).unionByName(_tag(synth, SYNTH, [label]))
    lab = col(label)
    agg = both.agg(
        F.count_if((F.col("side") == REAL) & (lab == FRAUD_LABEL)).alias("rf"),
        F.count_if(F.col("side") == REAL).alias("rn"),
        F.count_if((F.col("side") == SYNTH) & (lab == FRAUD_LABEL)).alias("sf"),
        F.count_if(F.col("side") == SYNTH).alias("sn"),
    )
    real_pct = F.coalesce(F.lit(100.0) * safe_ratio(F.col("rf"), F.col("rn")), F.lit(0.0))
    synth_pct = F.coalesce(F.lit(100.0) * safe_ratio(F.col("sf"), F.col("sn")), F.lit(0.0))
    return agg.select(real_pct.alias("real_fraud_pct"), synth_pct.alias("synth_fraud_pct")).select(
        "real_fraud_pct", "synth_fraud_pct", F.abs(F.col("synth_fraud_pct") - F.col("real_fraud_pct")).alias("gap_pct")
    )


def with_class_names(df: DataFrame, key: str = "txn_id", label: str = LABEL) -> DataFrame:
    """Every row with its key, label and class name."""
    return df.select(col(key), col(label).alias(LABEL), class_name(col(label)).alias("class_name"))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a sort of the whole table)."""
    return df.orderBy(col(order_by)).limit(n)


def column_values(
    real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS) + (LABEL,)
) -> DataFrame:
    """Long form (side, column_name, value) with missing values dropped per column."""
    parts = []
    for side, df in ((REAL, real), (SYNTH, synth)):
        present = [c for c in columns if c in df.columns]
        wide = df.select(F.lit(side).alias("side"), *[nan_to_null(col(c).cast("double")).alias(c) for c in present])
        parts.append(wide.unpivot(["side"], present, "column_name", "value").filter(F.col("value").isNotNull()))
    return parts[0].unionByName(parts[1])


def assemble_features(
    df: DataFrame,
    key: str = "txn_id",
    features: Sequence[str] = tuple(NUMERIC_COLUMNS),
    label: str = LABEL,
    category: str = "entry_mode",
) -> DataFrame:
    """One row per input row: key, the numeric features as an ordered array, category and label."""
    arr = F.array(*[nan_to_null(col(c).cast("double")) for c in features])
    return df.select(col(key), arr.alias("features"), col(category), col(label).alias("label"))


def rank_by_variance(df: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """Sample variance per column, rank 1 for the largest; ties in stored order, NULL last."""
    present = [c for c in df.columns if c in set(columns)]
    agg = df.agg(*[F.var_samp(nan_to_null(col(c).cast("double"))).alias(f"v{i}") for i, c in enumerate(present)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("variance"), F.lit(i).alias("pos")) for i, c in enumerate(present)]
    )
    long = agg.select(F.inline(rows))
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("pos"))
    return long.select("column_name", "variance", F.row_number().over(w).cast("int").alias("rank")).orderBy("rank")


def important_columns(
    df: DataFrame,
    k: int = 5,
    columns: Sequence[str] = tuple(NUMERIC_COLUMNS),
    pinned: Sequence[str] = ("Amount", "Time"),
    prefix: str = "V",
) -> DataFrame:
    """The first ``k`` columns to chart: pinned names, then ``prefix`` columns by variance, then the rest."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = rank_by_variance(df, columns)
    pin = F.array(*[F.lit(p) for p in pinned])
    tier = (
        F.when(F.array_contains(pin, F.col("column_name")), F.lit(0))
        .when(F.col("column_name").startswith(prefix), F.lit(1))
        .otherwise(F.lit(2))
    )
    pin_pos = F.coalesce(F.array_position(pin, F.col("column_name")), F.lit(0))
    w = Window.orderBy(tier, pin_pos, F.col("rank"))
    return (
        ranked.select(F.row_number().over(w).cast("int").alias("position"), "column_name")
        .filter(F.col("position") <= k)
        .orderBy("position")
    )


def _side_stats(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(col(c).cast("double"))
        aggs += [
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("pos"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.lit(side).alias("side"), F.inline(rows))


def compare_summary(
    real: DataFrame, synth: DataFrame, columns: Sequence[str] = ("Amount", "Time", "Class")
) -> DataFrame:
    """Mean, sample deviation, min and max of each column on both sides, full doubles."""
    present = [c for c in columns if c in real.columns and c in synth.columns]
    both = _side_stats(real, REAL, present).unionByName(_side_stats(synth, SYNTH, present))
    stats = ["mean", "std", "min", "max"]
    out = both.groupBy("column_name", "pos").agg(
        *[F.max(F.when(F.col("side") == REAL, F.col(s))).alias(f"real_{s}") for s in stats],
        *[F.max(F.when(F.col("side") == SYNTH, F.col(s))).alias(f"synth_{s}") for s in stats],
    )
    return out.orderBy("pos").drop("pos")


def missing_value_profile(
    real: DataFrame, synth: DataFrame, by: str = "run_id", columns: Sequence[str] = tuple(SHARED_COLUMNS)
) -> DataFrame:
    """NULL-or-NaN counts per shared column for the real table and for each synthetic run."""
    present = [c for c in columns if c in real.columns and c in synth.columns]
    missing = [
        (col(c).isNull() | F.isnan(col(c))) if dict(real.dtypes)[c] in ("double", "float") else col(c).isNull()
        for c in present
    ]
    flags = [m.cast("int").alias(f"m{i}") for i, m in enumerate(missing)]
    r = real.select(F.lit("real").alias("side"), *flags)
    s = synth.select(F.concat(F.lit("run_"), col(by).cast("string")).alias("side"), *flags)
    agg = r.unionByName(s).groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f"m{i}").alias(f"m{i}") for i in range(len(present))]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), F.col(f"m{i}").alias("n_null")) for i, c in enumerate(present)])
    out = agg.select("side", "n_rows", F.inline(rows))
    return out.select(
        "side",
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        (F.lit(100.0) * safe_ratio(F.col("n_null"), F.col("n_rows"))).alias("null_pct"),
    ).orderBy("side", F.col("column_name"))

