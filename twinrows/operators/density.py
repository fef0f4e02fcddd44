"""Density series behind real-versus-synthetic charts.

* ``histogram_density``: 50 equal-width bins over each side's own range,
  empty bins kept.
* ``kernel_density``: exact Gaussian kernel density (Scott's bandwidth) on a
  200-point grid; cost is distinct values x grid points, aggregated partially
  right after the expansion.
* ``approx_kernel_density``: the same grid from values pre-binned into bins
  narrower than a quarter bandwidth (each bin at its mean), for inputs too
  large for the exact sum; the error stays far below 1% of the peak.
* ``density_method`` / ``distribution_overlay``: pick histogram or kernel
  estimate per chosen column and stack the series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.functions.columns import col, literal_table, nan_to_null
from twinrows.operators.profile import REAL, SYNTH, important_columns
from twinrows.plans.layout import broadcast_bounded
from twinrows.schemas import LABEL, NUMERIC_COLUMNS

HIST_BINS = 50
GRID_POINTS = 200
# Columns with at most this many distinct values on both sides (and a V name) are drawn as histograms.
HISTOGRAM_MAX_DISTINCT = 10
# Pre-binning for the approximate kernel density: bins at most a quarter bandwidth wide.
APPROX_BINS_PER_BANDWIDTH = 4
APPROX_MIN_BINS = 256
_SQRT_2PI = math.sqrt(2.0 * math.pi)


def long_values(real: DataFrame, synth: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(side, column_name, value) for both sides, NaN and NULL dropped per column."""
    parts = []
    for side, df in ((REAL, real), (SYNTH, synth)):
        present = [c for c in columns if c in df.columns]
        wide = df.select(F.lit(side).alias("side"), *[nan_to_null(col(c).cast("double")).alias(c) for c in present])
        parts.append(wide.unpivot(["side"], present, "column_name", "value").filter(F.col("value").isNotNull()))
    return parts[0].unionByName(parts[1])


def _side_stats(values: DataFrame, n_columns: int) -> DataFrame:
    stats = values.groupBy("side", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"), F.stddev_samp("value").alias("sd")
    )
    return broadcast_bounded(stats, 2 * n_columns)


def histogram_density(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), bins: int = HIST_BINS) -> DataFrame:
    """(side, column_name, bin, bin_lo, bin_hi, n, density) for every side, column and bin."""
    values = long_values(real, synth, columns)
    stats = _side_stats(values, len(columns))
    flat = F.col("vmin") == F.col("vmax")
    stats = stats.select(
        "side",
        "column_name",
        "n",
        F.when(flat, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(flat, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = values.join(stats, ["side", "column_name"]).select(
        "side", "column_name", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("side", "column_name", "bin").agg(F.count(F.lit(1)).alias("cnt"))
    grid = stats.select("side", "column_name", "n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["side", "column_name", "bin"], "left").select(
        "side",
        "column_name",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("n"),
        (F.coalesce(F.col("cnt"), F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )
    return out


def _kde_grid(stats: DataFrame, points: int) -> DataFrame:
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    usable = stats.select("side", "column_name", "n", "vmin", "vmax", h.alias("h")).filter(F.col("h").isNotNull() & (F.col("h") > 0))
    return usable.select(
        "*",
        (F.col("vmin") - 3 * F.col("h")).alias("glo"),
        ((F.col("vmax") + 3 * F.col("h")) - (F.col("vmin") - 3 * F.col("h"))).alias("span"),
    )


def _kde_from_weighted(points_df: DataFrame, grid: DataFrame, points: int) -> DataFrame:
    """Sum Gaussian kernels of weighted points (side, column_name, value, weight) on each grid.

    Every partition adds its points' kernels into one vector per (side,
    column) with numpy, in Arrow batches; only those partial vectors (one row
    per grid point) are shuffled and summed.
    """
    joined = points_df.join(grid, ["side", "column_name"]).select("side", "column_name", "value", "weight", "h", "glo", "span")

    def partial_sums(batches):
        acc: dict = {}
        steps = np.arange(points, dtype="float64") / float(points - 1)
        for pdf in batches:
            for (side, name), part in pdf.groupby(["side", "column_name"], sort=False):
                h = float(part["h"].iloc[0])
                xs = float(part["glo"].iloc[0]) + steps * float(part["span"].iloc[0])
                v = part["value"].to_numpy(dtype="float64")
                w = part["weight"].to_numpy(dtype="float64")
                total = acc.get((side, name))
                for start in range(0, len(v), 4096):
                    z = (xs[None, :] - v[start : start + 4096, None]) / h
                    chunk = (w[start : start + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0)
                    total = chunk if total is None else total + chunk
                acc[(side, name)] = total
        for (side, name), total in acc.items():
            yield pd.DataFrame({"side": side, "column_name": name, "point": np.arange(points, dtype="int32"), "s": total})

    sums = joined.mapInPandas(partial_sums, "side string, column_name string, point int, s double").groupBy("side", "column_name", "point").agg(F.sum("s").alias("s"))
    out = sums.join(grid, ["side", "column_name"])
    x = F.col("glo") + F.col("point") * F.col("span") / F.lit(float(points - 1))
    return out.select("side", "column_name", "point", x.alias("x"), (F.col("s") / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI))).alias("density"))


def kernel_density(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), points: int = GRID_POINTS) -> DataFrame:
    """(side, column_name, point, x, density): exact Gaussian kernel density on a 200-point grid."""
    values = long_values(real, synth, columns)
    grid = broadcast_bounded(_kde_grid(_side_stats(values, len(columns)), points), 2 * len(columns))
    weighted = values.groupBy("side", "column_name", "value").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return _kde_from_weighted(weighted, grid, points)


def approx_kernel_density(real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), points: int = GRID_POINTS) -> DataFrame:
    """Kernel density on the same grid from pre-binned values (each bin at its mean)."""
    values = long_values(real, synth, columns)
    grid = broadcast_bounded(_kde_grid(_side_stats(values, len(columns)), points), 2 * len(columns))
    # Only bins that hold values become rows, so their number needs no upper limit.
    n_bins = F.greatest(F.lit(APPROX_MIN_BINS), F.ceil(F.lit(float(APPROX_BINS_PER_BANDWIDTH)) * (F.col("vmax") - F.col("vmin")) / F.col("h")))
    sized = grid.withColumn("bins", n_bins).withColumn("bw", (F.col("vmax") - F.col("vmin")) / F.col("bins"))
    binned = values.join(sized.select("side", "column_name", "vmin", "bw", "bins"), ["side", "column_name"]).select(
        "side",
        "column_name",
        "value",
        F.when(F.col("bw") > 0, F.least(F.floor((F.col("value") - F.col("vmin")) / F.col("bw")), F.col("bins") - 1)).otherwise(F.lit(0)).alias("b"),
    )
    centres = binned.groupBy("side", "column_name", "b").agg(F.avg("value").alias("value"), F.count(F.lit(1)).cast("double").alias("weight"))
    return _kde_from_weighted(centres.drop("b"), grid, points)


def density_method(
    real: DataFrame, synth: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS) + (LABEL,), prefix: str = "V", max_distinct: int = HISTOGRAM_MAX_DISTINCT
) -> DataFrame:
    """(column_name, real_distinct, synth_distinct, method) per column."""
    values = long_values(real, synth, columns)
    distinct = values.select("side", "column_name", (F.col("value") + F.lit(0.0)).alias("value")).distinct()
    counts = distinct.groupBy("column_name").agg(
        F.count_if(F.col("side") == REAL).alias("real_distinct"), F.count_if(F.col("side") == SYNTH).alias("synth_distinct")
    )
    order = {c: i for i, c in enumerate(columns)}
    grid = literal_table(real.sparkSession, ["column_name", "_pos"], list(order.items()), {"_pos": "int"})
    out = grid.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("real_distinct", F.lit(0)).cast("long").alias("real_distinct"),
        F.coalesce("synth_distinct", F.lit(0)).cast("long").alias("synth_distinct"),
        "_pos",
    )
    hist = (F.col("real_distinct") <= max_distinct) & (F.col("synth_distinct") <= max_distinct) & F.col("column_name").startswith(prefix)
    return out.select("column_name", "real_distinct", "synth_distinct", F.when(hist, "histogram").otherwise("kde").alias("method"), "_pos").orderBy("_pos").drop("_pos")


def distribution_overlay(real: DataFrame, synth: DataFrame, k: int = 5, columns: Sequence[str] = tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """Density series of the k chosen columns, histogram or kernel estimate per column."""
    chosen = [r["column_name"] for r in important_columns(real, k, columns).collect()]
    if not chosen:
        return real.sparkSession.createDataFrame([], "column_name string, method string, side string, point int, x double, density double")
    methods = {r["column_name"]: r["method"] for r in density_method(real, synth, chosen).collect()}
    hist_cols = [c for c in chosen if methods.get(c) == "histogram"]
    kde_cols = [c for c in chosen if methods.get(c) != "histogram"]
    parts = []
    if hist_cols:
        h = histogram_density(real, synth, hist_cols)
        parts.append(h.select("column_name", F.lit("histogram").alias("method"), "side", F.col("bin").alias("point"), ((F.col("bin_lo") + F.col("bin_hi")) / 2).alias("x"), "density"))
    if kde_cols:
        kd = kernel_density(real, synth, kde_cols)
        parts.append(kd.select("column_name", F.lit("kde").alias("method"), "side", "point", "x", "density"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
