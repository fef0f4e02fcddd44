"""Per-class Gaussian modes of every continuous column, and mode-specific normalisation.

Fitting (maximum likelihood by EM, 1 to 10 components chosen by BIC):

1. Values are counted in fixed bins, 8,192 between a number and its double;
   each bin keeps its count, mean and spread. One aggregate serves every column.
2. EM runs per (class, column) group with ``applyInPandas``. The number of
   components is chosen on at most ``COARSE_BINS`` neighbouring bins put
   together; from there EM goes on over all bins until it has converged. The
   bins are so narrow that this equals EM on the rows, and their number does not
   grow with the table. The M-step uses exact bin sums, so the weighted mean of
   the modes equals the sample mean.
3. One exact pass over all rows reports each pair's mean log-likelihood; a
   mixture that does not beat the single maximum-likelihood Gaussian is
   replaced by it.

The log-likelihood pass runs as vectorised per-partition numpy and emits only
partial sums. The fitted modes (at most classes x columns x 10 rows) are small
parameters and are assembled on the driver.

Normalisation picks, per value, the mode with the largest weighted density
(ties to the lower mode) and stores the offset (x - mean) / (4 sd).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.functions.columns import col, nan_to_null
from twinrows.plans.layout import value_bin
from twinrows.schemas import LABEL, NUMERIC_COLUMNS

MAX_MODES = 10
# At least this many rows per mode, so tiny classes get few modes.
ROWS_PER_MODE = 5
# Smallest mode deviation as a share of the column's deviation.
SD_FLOOR_SHARE = 1e-3
# Neighbouring bins are put together to this many while the number of modes is chosen.
COARSE_BINS = 256
MAX_ROUNDS = 100
TOLERANCE = 1e-6
_LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def _long(df: DataFrame, columns: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    wide = df.filter(col(label).isNotNull()).select(
        *[col(k) for k in keep], col(label).cast("int").alias(LABEL), *[nan_to_null(col(c).cast("double")).alias(c) for c in columns]
    )
    return wide.unpivot([*keep, LABEL], list(columns), "column_name", "value").filter(F.col("value").isNotNull())


def _even_start(n: np.ndarray, m: np.ndarray, m2: np.ndarray, k: int, sd_floor: float):
    """``k`` equal components at evenly spaced quantiles."""
    total = n.sum()
    mean = (n * m).sum() / total
    mu = np.interp((np.arange(k) + 0.5) / k, np.cumsum(n) / total, m)
    spread = math.sqrt(max(((m2 + n * (m - mean) ** 2).sum() / total), sd_floor**2))
    return np.full(k, 1.0 / k), mu, np.full(k, max(spread / k, sd_floor))


def _em(n: np.ndarray, m: np.ndarray, m2: np.ndarray, start: tuple, sd_floor: float):
    """EM on weighted bins from ``start``; returns (weights, means, sds, mean loglik at bin means)."""
    total = n.sum()
    w, mu, sd = start
    prev = -np.inf
    ll = -np.inf
    for _ in range(MAX_ROUNDS):
        logp = np.log(np.maximum(w, 1e-300)) - np.log(sd) - _LOG_SQRT_2PI - 0.5 * ((m[:, None] - mu) / sd) ** 2
        top = logp.max(axis=1, keepdims=True)
        dens = np.exp(logp - top)
        tot = dens.sum(axis=1, keepdims=True)
        ll = float(((np.log(tot[:, 0]) + top[:, 0]) * n).sum() / total)
        r = dens / tot
        nk = (r * n[:, None]).sum(axis=0)
        nk_safe = np.maximum(nk, 1e-300)
        mu = (r * (n * m)[:, None]).sum(axis=0) / nk_safe
        var = (r * (m2[:, None] + n[:, None] * (m[:, None] - mu) ** 2)).sum(axis=0) / nk_safe
        sd = np.sqrt(np.maximum(var, sd_floor**2))
        w = nk / total
        if ll - prev < TOLERANCE:
            break
        prev = ll
    keep = w > 1e-12
    return w[keep] / w[keep].sum(), mu[keep], sd[keep], ll


def _coarse(n: np.ndarray, m: np.ndarray, m2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bins put together to at most ``COARSE_BINS`` of about equal counts."""
    place = np.minimum((np.cumsum(n) - n / 2) * COARSE_BINS / n.sum(), COARSE_BINS - 1).astype(int)
    starts = np.flatnonzero(np.r_[True, np.diff(place) > 0])
    count = np.add.reduceat(n, starts)
    mean = np.add.reduceat(n * m, starts) / count
    own = np.repeat(mean, np.diff(np.r_[starts, len(n)]))
    return count, mean, np.add.reduceat(m2 + n * (m - own) ** 2, starts)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bin")
    n = pdf["n"].to_numpy(dtype="float64")
    m = pdf["mean"].to_numpy(dtype="float64")
    m2 = pdf["m2"].to_numpy(dtype="float64")
    total = n.sum()
    mean = (n * m).sum() / total
    var = (m2 + n * (m - mean) ** 2).sum() / total
    scale = max(abs(mean), math.sqrt(var), 1e-12)
    # Modes narrower than this share of the column's spread are not resolved.
    sd_floor = max(1e-6 * scale, SD_FLOOR_SHARE * math.sqrt(var))
    best = None
    if var <= (1e-12 * scale) ** 2:
        best = (np.array([1.0]), np.array([mean]), np.array([sd_floor]))
    else:
        coarse = _coarse(n, m, m2)
        for k in range(1, min(MAX_MODES, len(coarse[0]), max(1, int(total // ROWS_PER_MODE))) + 1):
            w, mu, sd, ll = _em(*coarse, _even_start(*coarse, k, sd_floor), sd_floor)
            bic = -2.0 * ll * total + (3 * len(w) - 1) * math.log(total)
            if best is None or bic < best[3]:
                best = (w, mu, sd, bic)
        best = _em(n, m, m2, best[:3], sd_floor)[:3]
    w, mu, sd = best
    return pd.DataFrame(
        {
            LABEL: np.full(len(w), int(pdf[LABEL].iloc[0]), dtype="int32"),
            "column_name": pdf["column_name"].iloc[0],
            "mode": np.arange(len(w), dtype="int32"),
            "weight": w,
            "mean": mu,
            "sd": sd,
            "n_total": np.full(len(w), total),
            "single_mean": np.full(len(w), mean),
            "single_sd": np.full(len(w), math.sqrt(max(var, 0.0))),
        }
    )


_FIT_SCHEMA = "Class int, column_name string, mode int, weight double, mean double, sd double, n_total double, single_mean double, single_sd double"


def _loglik_partials(long: DataFrame, mixtures: dict) -> DataFrame:
    """Per-partition sum of log mixture densities and value count per (class, column)."""

    def partials(batches):
        acc: dict = {}
        for pdf in batches:
            for (c, name), part in pdf.groupby([LABEL, "column_name"], sort=False):
                mix = mixtures.get((int(c), name))
                if mix is None:
                    continue
                w, mu, sd = mix
                v = part["value"].to_numpy(dtype="float64")
                logp = np.log(w) - np.log(sd) - _LOG_SQRT_2PI - 0.5 * ((v[:, None] - mu) / sd) ** 2
                top = logp.max(axis=1)
                ll = top + np.log(np.exp(logp - top[:, None]).sum(axis=1))
                key = (int(c), name)
                prev = acc.get(key, (0.0, 0.0))
                acc[key] = (prev[0] + float(ll.sum()), prev[1] + float(len(v)))
        if acc:
            keys = list(acc)
            yield pd.DataFrame(
                {LABEL: np.array([k[0] for k in keys], dtype="int32"), "column_name": [k[1] for k in keys], "ll": [acc[k][0] for k in keys], "n": [acc[k][1] for k in keys]}
            )

    return long.mapInPandas(partials, "Class int, column_name string, ll double, n double")


def fit_modes(df: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), label: str = LABEL) -> DataFrame:
    """(Class, column_name, mode, weight, mean, sd, loglik) for every class and continuous column."""
    spark = df.sparkSession
    long = _long(df, columns, label)
    value = F.col("value")
    stats = long.groupBy(LABEL, "column_name", value_bin(value).alias("bin")).agg(
        F.count(value).cast("double").alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("m2")
    )
    # The bins are few but costly, so they must not end up in one task.
    fitted = stats.repartition(2 * len(columns), LABEL, "column_name").groupBy(LABEL, "column_name").applyInPandas(_fit_group, _FIT_SCHEMA).toPandas()
    if fitted.empty:
        return spark.createDataFrame([], "Class int, column_name string, mode int, weight double, mean double, sd double, loglik double")
    mixtures = {
        (int(c), name): (g["weight"].to_numpy(), g["mean"].to_numpy(), g["sd"].to_numpy())
        for (c, name), g in fitted.sort_values("mode").groupby([LABEL, "column_name"])
    }
    ll_rows = _loglik_partials(long, mixtures).groupBy(LABEL, "column_name").agg((F.sum("ll") / F.sum("n")).alias("loglik")).collect()
    exact = {(int(r[LABEL]), r["column_name"]): r["loglik"] for r in ll_rows}
    out = []
    for (c, name), g in fitted.sort_values("mode").groupby([LABEL, "column_name"]):
        ll = exact.get((int(c), name))
        sm, ssd = float(g["single_mean"].iloc[0]), float(g["single_sd"].iloc[0])
        single_ll = -math.log(ssd) - _LOG_SQRT_2PI - 0.5 if ssd > 0 else None
        if len(g) > 1 and single_ll is not None and ll is not None and ll < single_ll:
            out.append((int(c), name, 0, 1.0, sm, ssd, single_ll))
            continue
        for r in g.itertuples():
            out.append((int(c), name, int(r.mode), float(r.weight), float(r.mean), float(r.sd), ll))
    schema = "Class int, column_name string, mode int, weight double, mean double, sd double, loglik double"
    return spark.createDataFrame(out, schema).orderBy(LABEL, "column_name", "mode")


def normalize_by_mode(df: DataFrame, modes: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS), key: str = "txn_id", label: str = LABEL) -> DataFrame:
    """(key, Class, column_name, value, mode, offset, decoded) for every labelled row and non-missing value.

    The mode is the one with the largest weighted density at the value (ties
    to the lower mode); the fitted modes (at most classes x columns x 10) are
    shipped with the task and every Arrow batch is scored with numpy.
    """
    table = modes.select(LABEL, "column_name", "mode", "weight", "mean", "sd").toPandas()
    params = {
        (int(c), name): (g["mode"].to_numpy(dtype="int32"), np.log(g["weight"].to_numpy()) - np.log(g["sd"].to_numpy()), g["mean"].to_numpy(), g["sd"].to_numpy())
        for (c, name), g in table.sort_values("mode").groupby([LABEL, "column_name"])
    }
    long = _long(df, columns, label, keep=[key])

    def encode(batches):
        for pdf in batches:
            parts = []
            for (c, name), part in pdf.groupby([LABEL, "column_name"], sort=False):
                fitted = params.get((int(c), name))
                if fitted is None:
                    continue
                ids, base, mu, sd = fitted
                v = part["value"].to_numpy(dtype="float64")
                score = base - 0.5 * ((v[:, None] - mu) / sd) ** 2
                k = score.argmax(axis=1)
                offset = (v - mu[k]) / (4.0 * sd[k])
                parts.append(
                    pd.DataFrame(
                        {
                            key: part[key].to_numpy(),
                            LABEL: part[LABEL].to_numpy(dtype="int32"),
                            "column_name": name,
                            "value": v,
                            "mode": ids[k],
                            "offset": offset,
                            "decoded": mu[k] + 4.0 * sd[k] * offset,
                        }
                    )
                )
            if parts:
                yield pd.concat(parts, ignore_index=True)

    schema = f"`{key}` bigint, Class int, column_name string, value double, mode int, offset double, decoded double"
    return long.mapInPandas(encode, schema)


def denormalize(encoded: DataFrame, modes: DataFrame, label: str = LABEL) -> DataFrame:
    """Values back from (Class, column_name, mode, offset): mean + 4 * sd * offset of that mode.

    The mode table holds at most classes x columns x 10 rows; the join is
    left to AQE, which broadcasts it from its runtime size.
    """
    params = modes.select(F.col(LABEL).alias("_c"), F.col("column_name").alias("_col"), F.col("mode").alias("_m"), F.col("mean").alias("_mu"), F.col("sd").alias("_sd"))
    joined = encoded.join(params, (F.col(label) == F.col("_c")) & (F.col("column_name") == F.col("_col")) & (F.col("mode") == F.col("_m")), "left")
    return joined.withColumn("value", F.col("_mu") + F.lit(4.0) * F.col("_sd") * F.col("offset")).drop("_c", "_col", "_m", "_mu", "_sd")
