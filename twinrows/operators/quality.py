"""Statistical quality of a synthetic table against the real one.

Every score is computed for a *group* of synthetic rows at once: one run, all
runs (grouped by ``run_id``) or matching classes on both sides. The real side
is aggregated once; when several synthetic groups share it, only its small
per-value summaries are repeated per group, never its rows.

* Column shapes: 1 - Kolmogorov-Smirnov distance for numeric columns (exact,
  from per-value counts and bucketed running sums) and 1 - total variation
  distance for categorical columns.
* Column pair trends: correlation similarity for numeric pairs (pairwise
  complete Pearson correlation from per-partition Gram sums) and contingency
  similarity for pairs with a categorical member (10 equal-width bins on the
  real range, NULL as its own cell).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.functions.columns import (
    QUALITY_THRESHOLDS,
    col,
    grade,
    literal_array,
    literal_map,
    literal_table,
    nan_to_null,
    unordered_pairs,
)
from twinrows.plans.layout import broadcast_bounded, value_bin
from twinrows.schemas import CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS

G = "_g"
CONTINGENCY_BINS = 10


@dataclass
class Pairing:
    """Real and synthetic rows tagged with a group id ``_g``.

    ``groups`` lists the group ids scored. When the synthetic side is grouped
    but the real side is not, real summaries are computed once and spread to
    every group with :meth:`spread`.
    """

    real: DataFrame
    synth: DataFrame
    groups: list
    by: str | None
    spread_real: bool
    # Precomputed synthetic-side statistics by kind ("num", "cat", "gram",
    # "joint", "rows"), for example accumulated by a streaming query.
    synth_stats: dict | None = None
    # Real-side column means (the Gram shift) and ranges (the contingency
    # bins) per column list; computed once from the real rows when not given.
    known_moments: dict | None = None

    def synth_stat(self, kind: str, build):
        if self.synth_stats is not None and kind in self.synth_stats:
            return self.synth_stats[kind]
        return build(self.synth)

    def moments(self, columns: Sequence[str]) -> tuple[list, dict]:
        key = tuple(columns)
        if self.known_moments is None:
            self.known_moments = {}
        if key not in self.known_moments:
            self.known_moments[key] = real_moments(self.real, columns)
        return self.known_moments[key]

    @property
    def spark(self) -> SparkSession:
        return self.synth.sparkSession

    def spread(self, real_stats: DataFrame) -> DataFrame:
        if not self.spread_real:
            return real_stats
        return real_stats.withColumn(G, F.explode(literal_array([int(g) for g in self.groups]).cast("array<bigint>")))

    def grid(self, names: Sequence[str] = (), rows: Sequence[tuple] = ((),), types: dict | None = None) -> DataFrame:
        """Every group crossed with a small table of literal rows."""
        table = literal_table(self.spark, names, rows, types) if names else self.spark.range(1).select()
        return table.select(F.explode(literal_array([int(g) for g in self.groups]).cast("array<bigint>")).alias(G), *names)

    def finish(self, df: DataFrame) -> DataFrame:
        """Rename the group id back to the grouping column, or drop it."""
        if self.by is None:
            return df.drop(G)
        return df.withColumnRenamed(G, self.by)

    def group_type(self) -> T.DataType:
        return T.IntegerType() if self.by == LABEL else T.LongType()


def pair_sides(real: DataFrame, synth: DataFrame, by: str | None = None, match: bool = False) -> Pairing:
    """Tag both sides with a group id.

    ``by=None``: one group. ``by`` on the synthetic side only: one group per
    value, each scored against the whole real table. ``match=True``: ``by``
    exists on both sides and groups present (non-NULL) on both are scored.
    """
    if by is None:
        return Pairing(real.withColumn(G, F.lit(0).cast("long")), synth.withColumn(G, F.lit(0).cast("long")), [0], None, False)
    s_groups = [r[0] for r in synth.select(col(by)).filter(col(by).isNotNull()).distinct().collect()]
    synth_g = synth.withColumn(G, col(by).cast("long"))
    if match:
        r_groups = {r[0] for r in real.select(col(by)).filter(col(by).isin(s_groups)).distinct().collect()}
        groups = sorted(g for g in s_groups if g in r_groups)
        keep = [int(g) for g in groups]
        real_g = real.withColumn(G, col(by).cast("long")).filter(F.col(G).isin(*keep)) if keep else real.withColumn(G, F.lit(None).cast("long")).filter(F.lit(False))
        synth_g = synth_g.filter(F.col(G).isin(*keep)) if keep else synth_g.filter(F.lit(False))
        return Pairing(real_g, synth_g, groups, by, False)
    return Pairing(real.withColumn(G, F.lit(0).cast("long")), synth_g, sorted(s_groups), by, True)


def _numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    wide = df.select(F.col(G), *[nan_to_null(col(c).cast("double")).alias(c) for c in columns])
    return wide.unpivot([G], list(columns), "column_name", "value").filter(F.col("value").isNotNull())


def _categorical_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    wide = df.select(F.col(G), *[col(c).cast("string").alias(c) for c in columns])
    return wide.unpivot([G], list(columns), "column_name", "value").filter(F.col("value").isNotNull())


def numeric_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(_g, column_name, value, n): rows per distinct non-missing value of each numeric column."""
    return _numeric_long(df, columns).groupBy(G, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def categorical_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(_g, column_name, value, n): rows per non-NULL category (as text) of each categorical column."""
    return _categorical_long(df, columns).groupBy(G, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(G).agg(F.count(F.lit(1)).alias("n"))


def real_moments(real: DataFrame, columns: Sequence[str]) -> tuple[list, dict]:
    """Means (0 when undefined) and (min, max) of the real numeric columns in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = real.agg(*aggs).collect()[0]
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(columns))]
    return means, {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def _empty_scores(p: Pairing, metric: str) -> DataFrame:
    return p.spark.createDataFrame([], f"{G} long, column_name string, metric string, score double")


# ---------------------------------------------------------------- shapes


def ks_scores(p: Pairing, columns: Sequence[str] = tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """(_g, column_name, metric, score): 1 - KS distance per numeric column and group.

    Between two consecutive synthetic values the synthetic CDF is flat while
    the real one only rises, so the largest gap is found at synthetic values:
    |F_r(v) - F_s(v)| and |F_r(v-) - F_s(previous)| at every synthetic value
    v. The real CDF is therefore only needed at synthetic values: one ordered
    pass over the real and all groups' synthetic points per column gives it,
    so real points are never repeated per group.
    """
    columns = [c for c in columns if c in p.real.columns and c in p.synth.columns]
    if not columns or not p.groups:
        return _empty_scores(p, "ks_complement")
    # _rg: the real partition a point is compared with (0 when the real side is shared by all groups).
    rg = F.lit(0).cast("long") if p.spread_real else F.col(G)
    real_counts = numeric_counts(p.real, columns).select(rg.alias("_rg"), F.lit(None).cast("long").alias(G), "column_name", "value", F.col("n").cast("double").alias("n_r"), F.lit(0.0).alias("n_s"))
    synth_counts = p.synth_stat("num", lambda df: numeric_counts(df, columns))
    synth_points = synth_counts.select(rg.alias("_rg"), G, "column_name", "value", F.lit(0.0).alias("n_r"), F.col("n").cast("double").alias("n_s"))
    # Real points sort before synthetic ones at the same value. Every count
    # first starts at the bin's lower end, so each task sorts single bins.
    points = real_counts.unionByName(synth_points).withColumn("_syn", F.col(G).isNotNull()).withColumn("_bin", value_bin(F.col("value")))
    in_order = Window.partitionBy("_rg", "column_name", "_bin").orderBy("value", "_syn", G).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_real = F.last(F.when(~F.col("_syn"), F.struct(F.col("value").alias("v"), F.col("n_r").alias("n"))), ignorenulls=True).over(in_order)
    own = Window.partitionBy("_rg", "column_name", "_bin", G).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("le", F.sum("n_r").over(in_order)).withColumn("_last", last_real).withColumn("upto", F.sum("n_s").over(own))
    less = F.col("le") - F.when(F.col("_last.v") == F.col("value"), F.col("_last.n")).otherwise(F.lit(0.0))
    # Totals come from the rows where there are any: values need no shuffle to be counted.
    tot_r = _numeric_long(p.real, columns).groupBy(rg.alias("_rg"), "column_name").agg(F.count("*").cast("double").alias("tot_r"))
    if p.synth_stats is not None and "num" in p.synth_stats:
        tot_s = synth_counts.groupBy(G, "column_name").agg(F.sum("n").cast("double").alias("tot_s"))
    else:
        tot_s = _numeric_long(p.synth, columns).groupBy(G, "column_name").agg(F.count("*").cast("double").alias("tot_s"))
    totals = tot_s.withColumn("_rg", rg).join(tot_r, ["_rg", "column_name"]).select(G, "column_name", "tot_r", "tot_s")
    # The gap at a point is the gap at its bin's lower end plus a part from
    # within the bin, so the extremes of that part are all a bin has to keep.
    points = points.join(broadcast_bounded(totals, len(p.groups) * len(columns)), [G, "column_name"], "left")
    after = F.col("le") / F.col("tot_r") - F.col("upto") / F.col("tot_s")
    before = less / F.col("tot_r") - (F.col("upto") - F.col("n_s")) / F.col("tot_s")
    bins = points.groupBy("_rg", G, "column_name", "_bin").agg(
        F.sum("n_r").alias("n_r"), F.sum("n_s").alias("n_s"), F.max(F.greatest(after, before)).alias("high"), F.min(F.least(after, before)).alias("low"),
        F.max("tot_r").alias("tot_r"), F.max("tot_s").alias("tot_s"),
    )
    lower_r = Window.partitionBy("_rg", "column_name").orderBy("_bin").rangeBetween(Window.unboundedPreceding, -1)
    lower_s = Window.partitionBy("_rg", "column_name", G).orderBy("_bin").rangeBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_r").over(lower_r), F.lit(0.0)) / F.col("tot_r") - F.coalesce(F.sum("n_s").over(lower_s), F.lit(0.0)) / F.col("tot_s")
    gap = F.greatest(F.abs(F.col("start") + F.col("high")), F.abs(F.col("start") + F.col("low")))
    dist = bins.withColumn("start", start).filter(F.col(G).isNotNull()).groupBy(G, "column_name").agg(F.max(gap).alias("d"), F.max("tot_r").alias("tot_r"), F.max("tot_s").alias("tot_s"))
    score = F.when((F.col("tot_r") > 0) & (F.col("tot_s") > 0), F.lit(1.0) - F.col("d"))
    grid = p.grid(["column_name"], [(c,) for c in columns])
    return grid.join(dist, [G, "column_name"], "left").select(G, "column_name", F.lit("ks_complement").alias("metric"), score.alias("score"))


def tv_scores(p: Pairing, columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """(_g, column_name, metric, score): 1 - total variation distance per categorical column."""
    columns = [c for c in columns if c in p.real.columns and c in p.synth.columns]
    if not columns or not p.groups:
        return _empty_scores(p, "tv_complement")

    def shares(counts: DataFrame, tag: str) -> DataFrame:
        total = F.sum("n").over(Window.partitionBy(G, "column_name"))
        return counts.select(G, "column_name", "value", (F.col("n") / total).alias("p_" + tag), total.alias("N_" + tag))

    r = p.spread(shares(categorical_counts(p.real, columns), "r"))
    s = shares(p.synth_stat("cat", lambda df: categorical_counts(df, columns)), "s")
    both = r.select(G, "column_name", "value", "p_r", F.lit(0.0).alias("p_s"), "N_r", F.lit(0).cast("long").alias("N_s")).unionByName(
        s.select(G, "column_name", "value", F.lit(0.0).alias("p_r"), "p_s", F.lit(0).cast("long").alias("N_r"), "N_s")
    )
    per_value = both.groupBy(G, "column_name", "value").agg(
        F.abs(F.sum("p_r") - F.sum("p_s")).alias("diff"), F.max("N_r").alias("N_r"), F.max("N_s").alias("N_s")
    )
    dist = per_value.groupBy(G, "column_name").agg(F.sum("diff").alias("tv"), F.max("N_r").alias("N_r"), F.max("N_s").alias("N_s"))
    score = F.when((F.col("N_r") > 0) & (F.col("N_s") > 0), F.lit(1.0) - F.lit(0.5) * F.col("tv"))
    grid = p.grid(["column_name"], [(c,) for c in columns])
    return grid.join(dist, [G, "column_name"], "left").select(G, "column_name", F.lit("tv_complement").alias("metric"), score.alias("score"))


def shape_scores(p: Pairing, numeric: Sequence[str] = tuple(NUMERIC_COLUMNS), categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """(_g, column_name, metric, score, shape_score) over numeric and categorical columns."""
    order = {c: i for i, c in enumerate(list(numeric) + list(categorical))}
    rows = ks_scores(p, numeric).unionByName(tv_scores(p, categorical))
    pos = F.element_at(literal_map(order), F.col("column_name"))
    mean = F.avg("score").over(Window.partitionBy(G))
    return rows.select(G, "column_name", "metric", "score", mean.alias("shape_score"), pos.alias("_pos"))


# ---------------------------------------------------------------- trends


_MOMENT_SCHEMA = T.StructType(
    [T.StructField(G, T.LongType()), T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for n in ("n", "sa", "sb", "saa", "sbb", "sab")]
)


def gram_partials(df: DataFrame, columns: Sequence[str], shift: Sequence[float]) -> DataFrame:
    """Per-partition NULL-masked Gram sums of shifted values for every column pair.

    Emits one row per (group, i < j) and partition; summing these rows over
    partitions gives pairwise-complete sums for Pearson correlation. The
    shift (a per-column constant such as the real mean) keeps the sums of
    squares well conditioned.
    """
    cols = list(columns)
    k = len(cols)
    c0 = np.asarray(shift, dtype="float64")
    iu, ju = np.triu_indices(k, 1)
    wide = df.select(F.col(G), *[nan_to_null(col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])

    def partials(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, part in pdf.groupby(G, sort=False):
                x = part[[f"c{i}" for i in range(k)]].to_numpy(dtype="float64", na_value=np.nan)
                m = ~np.isnan(x)
                x0 = np.where(m, x - c0, 0.0)
                mf = m.astype("float64")
                stats = np.stack([mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0])
                if g in acc:
                    acc[g] += stats
                else:
                    acc[g] = stats
        for g, st in acc.items():
            n, sa_rows, saa_rows, sab = st
            # sa_rows[a, b] = sum of a over rows where b is present.
            yield pd.DataFrame(
                {
                    G: np.full(len(iu), int(g), dtype="int64"),
                    "i": iu.astype("int32"),
                    "j": ju.astype("int32"),
                    "n": n[iu, ju],
                    "sa": sa_rows[iu, ju],
                    "sb": sa_rows[ju, iu],
                    "saa": saa_rows[iu, ju],
                    "sbb": saa_rows[ju, iu],
                    "sab": sab[iu, ju],
                }
            )

    return wide.mapInPandas(partials, _MOMENT_SCHEMA)


def correlations_from_sums(sums: DataFrame) -> DataFrame:
    """Pearson r from summed Gram rows; NULL with fewer than two rows or a constant member."""
    n = F.col("n")
    va = F.col("saa") - F.try_divide(F.col("sa") * F.col("sa"), n)
    vb = F.col("sbb") - F.try_divide(F.col("sb") * F.col("sb"), n)
    cov = F.col("sab") - F.try_divide(F.col("sa") * F.col("sb"), n)
    tiny_a = va <= F.lit(1e-12) * F.greatest(F.col("saa"), F.lit(1e-300))
    tiny_b = vb <= F.lit(1e-12) * F.greatest(F.col("sbb"), F.lit(1e-300))
    r = F.when((n >= 2) & ~tiny_a & ~tiny_b, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, F.sqrt(va * vb)))))
    return sums.select(G, "i", "j", r.alias("r"))


def summed_gram(df: DataFrame, columns: Sequence[str], shift: Sequence[float]) -> DataFrame:
    parts = gram_partials(df, columns, shift)
    return parts.groupBy(G, "i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])


def correlation_scores(p: Pairing, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), shift: Sequence[float] | None = None) -> DataFrame:
    """(_g, column_a, column_b, metric, score, real_corr, synth_corr) for every numeric pair."""
    columns = [c for c in columns if c in p.real.columns and c in p.synth.columns]
    if shift is None:
        shift = p.moments(columns)[0]
    r_real = p.spread(correlations_from_sums(summed_gram(p.real, columns, shift)).withColumnRenamed("r", "real_corr"))
    r_syn = correlations_from_sums(p.synth_stat("gram", lambda df: summed_gram(df, columns, shift))).withColumnRenamed("r", "synth_corr")
    pairs = unordered_pairs(range(len(columns)))
    names = literal_array(columns)
    grid = p.grid(["i", "j"], pairs, {"i": "int", "j": "int"})
    joined = grid.join(r_real, [G, "i", "j"], "left").join(r_syn, [G, "i", "j"], "left")
    score = F.lit(1.0) - F.abs(F.col("real_corr") - F.col("synth_corr")) / F.lit(2.0)
    return joined.select(
        G,
        F.element_at(names, F.col("i") + 1).alias("column_a"),
        F.element_at(names, F.col("j") + 1).alias("column_b"),
        F.lit("correlation_similarity").alias("metric"),
        score.alias("score"),
        "real_corr",
        "synth_corr",
        "i",
        "j",
    )


def bin_expr(c: str, lo: float | None, hi: float | None, bins: int = CONTINGENCY_BINS):
    """Equal-width bin on the real range, clamped to the end bins; NULL stays NULL."""
    v = nan_to_null(col(c).cast("double"))
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0))
    w = (hi - lo) / bins
    # greatest/least skip NULLs, so a missing value is kept NULL explicitly.
    return F.when(v.isNotNull(), F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1))).cast("int")


def contingency_pairs(numeric: Sequence[str], categorical: Sequence[str]) -> list[tuple[str, str]]:
    """Unordered pairs of the shared columns with at least one categorical member."""
    cats = set(categorical)
    return [(a, b) for a, b in unordered_pairs(list(numeric) + list(categorical)) if a in cats or b in cats]


def joint_rows(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], members: dict) -> DataFrame:
    """(_g, num, bin, k0..kT-1): one row per input row and numeric column, not aggregated.

    The binned numeric columns are unpivoted with the categorical members kept
    beside them (as text, NULL included). Summing these rows gives every
    contingency pair's cells; a streaming query can aggregate them as state.
    """
    cats = [f"k{t}" for t in range(len(categorical))]
    binned = df.select(
        F.col(G),
        *[members[c].cast("string").alias(f"b{i}") for i, c in enumerate(numeric)],
        *[members[c].cast("string").alias(f"k{t}") for t, c in enumerate(categorical)],
    )
    if numeric:
        return binned.unpivot([G] + cats, [f"b{i}" for i in range(len(numeric))], "num", "bin")
    return binned.withColumn("num", F.lit(None).cast("string")).withColumn("bin", F.lit(None).cast("string"))


def joint_counts(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], members: dict) -> DataFrame:
    """(_g, num, bin, k0..kT-1, n): counts of :func:`joint_rows`."""
    cats = [f"k{t}" for t in range(len(categorical))]
    return joint_rows(df, numeric, categorical, members).groupBy(G, "num", *cats, "bin").agg(F.count(F.lit(1)).alias("n"))


def cells_from_joint(joint: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(_g, pair, a, b, n): every contingency pair's cells, summed from the joint counts.

    Pair k of contingency_pairs: (numeric i, categorical t) is i * T + t;
    categorical pairs (s, t), s < t, follow in order after all of those. The
    categorical pairs are counted from the rows of the first numeric column,
    which hold every input row once.
    """
    n_num, n_cat = len(numeric), len(categorical)
    num_i = F.substring(F.col("num"), 2, 10).cast("int")
    cells = [F.struct((num_i * F.lit(n_cat) + F.lit(t)).alias("pair"), F.col("bin").alias("a"), F.col(f"k{t}").alias("b")) for t in range(n_cat)]
    cat_pairs = [(s_, t) for s_ in range(n_cat) for t in range(s_ + 1, n_cat)]
    first = (num_i == 0) if numeric else F.lit(True)
    for r, (s_, t) in enumerate(cat_pairs):
        cells.append(F.when(first, F.struct(F.lit(n_num * n_cat + r).alias("pair"), F.col(f"k{s_}").alias("a"), F.col(f"k{t}").alias("b"))))
    if not numeric:
        cells = cells[n_cat:]
    exploded = joint.select(G, "n", F.explode(F.array(*cells)).alias("c")).filter(F.col("c").isNotNull())
    out = exploded.select(G, F.col("c.pair").alias("pair"), F.col("c.a").alias("a"), F.col("c.b").alias("b"), "n")
    return out.groupBy(G, "pair", "a", "b").agg(F.sum("n").alias("n"))


def contingency_members(numeric: Sequence[str], categorical: Sequence[str], ranges: dict) -> dict:
    cats = set(categorical)
    return {c: (col(c) if c in cats else bin_expr(c, *ranges[c])) for c in list(numeric) + list(categorical)}


def contingency_scores(
    p: Pairing,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    ranges: dict | None = None,
) -> DataFrame:
    """(_g, column_a, column_b, metric, score) for pairs with a categorical member."""
    numeric = [c for c in numeric if c in p.real.columns and c in p.synth.columns]
    categorical = [c for c in categorical if c in p.real.columns and c in p.synth.columns]
    pairs = contingency_pairs(numeric, categorical)
    if ranges is None:
        ranges = p.moments(numeric)[1]
    members = contingency_members(numeric, categorical, ranges)

    def shares(joint: DataFrame, tag: str) -> DataFrame:
        counts = cells_from_joint(joint, numeric, categorical)
        total = F.sum("n").over(Window.partitionBy(G, "pair"))
        return counts.select(G, "pair", "a", "b", (F.col("n") / total).alias("p_" + tag))

    r = p.spread(shares(joint_counts(p.real, numeric, categorical, members), "r"))
    s = shares(p.synth_stat("joint", lambda df: joint_counts(df, numeric, categorical, members)), "s")
    both = r.select(G, "pair", "a", "b", "p_r", F.lit(0.0).alias("p_s"), F.lit(1).alias("has_r"), F.lit(0).alias("has_s")).unionByName(
        s.select(G, "pair", "a", "b", F.lit(0.0).alias("p_r"), "p_s", F.lit(0).alias("has_r"), F.lit(1).alias("has_s"))
    )
    # eqNullSafe grouping keeps the NULL cells as their own cells.
    per_cell = both.groupBy(G, "pair", "a", "b").agg(
        F.abs(F.sum("p_r") - F.sum("p_s")).alias("diff"), F.max("has_r").alias("has_r"), F.max("has_s").alias("has_s")
    )
    dist = per_cell.groupBy(G, "pair").agg(F.sum("diff").alias("tv"), F.max("has_r").alias("has_r"), F.max("has_s").alias("has_s"))
    score = F.when((F.col("has_r") == 1) & (F.col("has_s") == 1), F.lit(1.0) - F.lit(0.5) * F.col("tv"))
    grid = p.grid(["pair", "column_a", "column_b"], [(k, a, b) for k, (a, b) in enumerate(pairs)], {"pair": "int"})
    return grid.join(dist, [G, "pair"], "left").select(
        G, "column_a", "column_b", F.lit("contingency_similarity").alias("metric"), score.alias("score"), "pair"
    )


def trend_scores(
    p: Pairing,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
) -> DataFrame:
    """(_g, column_a, column_b, metric, score, trend_score) over every shared pair."""
    order = {c: i for i, c in enumerate(list(numeric) + list(categorical))}
    corr = correlation_scores(p, numeric).select(G, "column_a", "column_b", "metric", "score")
    cont = contingency_scores(p, numeric, categorical).select(G, "column_a", "column_b", "metric", "score")
    rows = corr.unionByName(cont)
    pos = literal_map(order)
    return rows.select(
        G,
        "column_a",
        "column_b",
        "metric",
        "score",
        F.avg("score").over(Window.partitionBy(G)).alias("trend_score"),
        F.element_at(pos, F.col("column_a")).alias("_pa"),
        F.element_at(pos, F.col("column_b")).alias("_pb"),
    )


def quality_scores(p: Pairing, numeric: Sequence[str] = tuple(NUMERIC_COLUMNS), categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """(_g, n_real, n_synth, shape_score, trend_score, overall_quality) per group."""
    shapes = shape_scores(p, numeric, categorical).groupBy(G).agg(F.avg("score").alias("shape_score"))
    trends = trend_scores(p, numeric, categorical).groupBy(G).agg(F.avg("score").alias("trend_score"))
    n_real = p.spread(row_counts(p.real)).withColumnRenamed("n", "n_real")
    n_synth = p.synth_stat("rows", row_counts).withColumnRenamed("n", "n_synth")
    grid = p.grid()
    out = (
        grid.join(n_real, G, "left")
        .join(n_synth, G, "left")
        .join(shapes, G, "left")
        .join(trends, G, "left")
    )
    overall = F.when(F.col("trend_score").isNull(), F.col("shape_score")).otherwise((F.col("shape_score") + F.col("trend_score")) / F.lit(2.0))
    return out.select(
        G,
        F.coalesce(F.col("n_real"), F.lit(0)).cast("long").alias("n_real"),
        F.coalesce(F.col("n_synth"), F.lit(0)).cast("long").alias("n_synth"),
        "shape_score",
        "trend_score",
        overall.alias("overall_quality"),
    )


# ---------------------------------------------------------------- public API


def ks_complement(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), by: str | None = None, match: bool = False) -> DataFrame:
    """Shape score of each numeric column: 1 - Kolmogorov-Smirnov distance."""
    p = pair_sides(real, synth, by, match)
    return p.finish(ks_scores(p, columns).withColumn(G, F.col(G).cast(p.group_type())))


def tv_complement(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS), by: str | None = None, match: bool = False) -> DataFrame:
    """Shape score of each categorical column: 1 - total variation distance."""
    p = pair_sides(real, synth, by, match)
    return p.finish(tv_scores(p, columns).withColumn(G, F.col(G).cast(p.group_type())))


def column_shapes(
    real: DataFrame,
    synth: DataFrame,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    by: str | None = None,
    match: bool = False,
) -> DataFrame:
    """Per-column shape table with the mean shape score repeated on every row."""
    p = pair_sides(real, synth, by, match)
    out = shape_scores(p, numeric, categorical).withColumn(G, F.col(G).cast(p.group_type()))
    return p.finish(out.orderBy(G, "_pos").drop("_pos"))


def per_class_column_shapes(real: DataFrame, synth: DataFrame, label: str = LABEL) -> DataFrame:
    """Shape scores within each class present on both sides, label column excluded."""
    numeric = [c for c in NUMERIC_COLUMNS]
    categorical = [c for c in CATEGORICAL_COLUMNS if c != label]
    p = pair_sides(real, synth, label, match=True)
    out = shape_scores(p, numeric, categorical).withColumn(G, F.col(G).cast("int"))
    return out.orderBy(G, "_pos").select(F.col(G).alias(LABEL), "column_name", "metric", "score")


def correlation_similarity(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), by: str | None = None) -> DataFrame:
    """Trend score of each numeric pair from the real and synthetic Pearson correlations."""
    p = pair_sides(real, synth, by)
    out = correlation_scores(p, columns).orderBy(G, "i", "j").drop("i", "j")
    return p.finish(out)


def contingency_similarity(
    real: DataFrame,
    synth: DataFrame,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    by: str | None = None,
) -> DataFrame:
    """Trend score of each pair with a categorical member from joint cell shares."""
    p = pair_sides(real, synth, by)
    return p.finish(contingency_scores(p, numeric, categorical).orderBy(G, "pair").drop("pair"))


def column_pair_trends(
    real: DataFrame,
    synth: DataFrame,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    by: str | None = None,
) -> DataFrame:
    """Per-pair trend table with the mean trend score repeated on every row."""
    p = pair_sides(real, synth, by)
    out = trend_scores(p, numeric, categorical).orderBy(G, "_pa", "_pb").drop("_pa", "_pb")
    return p.finish(out)


def quality_report(
    real: DataFrame,
    synth: DataFrame,
    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS),
    categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    by: str | None = None,
) -> DataFrame:
    """Row counts, shape and trend means and the overall quality score (per group)."""
    p = pair_sides(real, synth, by)
    return p.finish(quality_scores(p, numeric, categorical).orderBy(G))


def quality_grade(report: DataFrame) -> DataFrame:
    """Add the grade of the unrounded overall quality score."""
    return report.withColumn("grade", grade(F.col("overall_quality"), QUALITY_THRESHOLDS))


# ---------------------------------------------------------------- approximate shapes

# Quantile probabilities used by the approximate KS score, and the sketch
# accuracy (relative rank error 1/accuracy).
APPROX_QUANTILES = 1000
APPROX_ACCURACY = 20_000


def approx_ks_scores(p: Pairing, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), quantiles: int = APPROX_QUANTILES, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """1 - KS distance estimated from mergeable quantile sketches of each side.

    With q quantiles and rank error e, each step CDF is known to within
    1/q + e, so the score is within 2 * (1/q + 2e) of the exact one; the
    defaults keep that below 0.003. No sort of the rows is needed: each side
    is summarised by one partial aggregate.
    """
    columns = [c for c in columns if c in p.real.columns and c in p.synth.columns]
    probs = [i / quantiles for i in range(quantiles + 1)]

    def sketch(df: DataFrame, tag: str) -> DataFrame:
        return _numeric_long(df, columns).groupBy(G, "column_name").agg(F.percentile_approx("value", literal_array(probs), accuracy).alias("q_" + tag))

    def points(sk: DataFrame, tag: str) -> DataFrame:
        pts = sk.select(G, "column_name", F.posexplode("q_" + tag).alias("k", "v"))
        return pts.select(G, "column_name", "v", F.lit(tag).alias("side"), (F.col("k") / F.lit(float(quantiles))).alias("pr"))

    pts = points(p.spread(sketch(p.real, "r")), "r").unionByName(points(sketch(p.synth, "s"), "s"))
    # Each side's CDF estimate at every point: the largest probability whose
    # quantile is <= the point (RANGE frame, so ties count together).
    upto = Window.partitionBy(G, "column_name").orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(G, "column_name")
    evals = pts.select(
        G,
        "column_name",
        F.coalesce(F.max(F.when(F.col("side") == "r", F.col("pr"))).over(upto), F.lit(0.0)).alias("fr"),
        F.coalesce(F.max(F.when(F.col("side") == "s", F.col("pr"))).over(upto), F.lit(0.0)).alias("fs"),
        (F.max(F.when(F.col("side") == "r", 1)).over(whole) * F.max(F.when(F.col("side") == "s", 1)).over(whole)).alias("ok"),
    )
    dist = evals.groupBy(G, "column_name").agg(F.max(F.abs(F.col("fr") - F.col("fs"))).alias("d"), F.max("ok").alias("ok"))
    score = F.when(F.col("ok") == 1, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - F.col("d"))))
    grid = p.grid(["column_name"], [(c,) for c in columns])
    return grid.join(dist, [G, "column_name"], "left").select(G, "column_name", F.lit("ks_complement").alias("metric"), score.alias("score"))


def approx_ks_complement(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), by: str | None = None) -> DataFrame:
    """Approximate shape score of each numeric column from quantile sketches."""
    p = pair_sides(real, synth, by)
    return p.finish(approx_ks_scores(p, columns))
