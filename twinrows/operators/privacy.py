"""How close synthetic rows come to real ones.

Copies are counted exactly by a join. For the other rows, the distances to
their nearest real rows are needed only as quantiles, so each run's rows are
drawn by a hash of their id until order statistics prove the quantiles; small
runs are searched whole. The drawn rows go to the executors in blocks, and the
real rows are compared with them where they lie: real rows are read but never
moved. A comparison ends as soon as a row is too far away to be the nearest, so
the distances are exact and most real rows cost little.

These are measurements. They prove nothing about what an attacker can learn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.functions.columns import clean_missing, col, literal_table

QUANTILES = (0.05, 0.5)
TOLERANCE = 0.05
# Rows drawn for a run at first, and at most; a draw of this size fixes the quantile's rank to within 0.2%.
FIRST_DRAW, LARGEST_DRAW = 2000, 1_000_000
QUERY_BLOCK = 20_000
# Queries compared at a time, columns that decide which rows they are compared with in full, and steps that a difference is counted in.
TOGETHER, LEADING, STEPS = 64, 32, 1000
# Rows compared at a time: few until there is a first best, then more.
FIRST_ROWS, MOST_ROWS = 256, 4096
# Standard errors on either side of a quantile's rank; the true one is outside once in a thousand times.
CERTAINTY = 3.3
MISSING = -1e18


def _codes(numeric: Sequence[str], categorical: Sequence[str], ranges: dict[str, tuple[float | None, float | None]]) -> Column:
    """A row as numbers whose differences, cut at 1, are the columns' distances."""

    def scaled(name: str) -> Column:
        low, high = ranges[name]
        value = col(name).cast("double")
        if low is None or low == high:
            return F.when(value == low, 0.0).otherwise(9.0) if low is not None else F.lit(0.0)
        return (value - low) / (high - low)

    codes = [F.when(col(c).isNull(), MISSING).otherwise(scaled(c)) for c in numeric]
    codes += [F.when(col(c).isNull(), MISSING).otherwise(F.shiftright(F.xxhash64(col(c).cast("string")), 12).cast("double")) for c in categorical]
    return F.array(*codes)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _improve(best: np.ndarray, queries: np.ndarray, rows: np.ndarray, numeric: int) -> None:
    """Lower each query's smallest sum of differences to what ``rows`` offer.

    The first ``numeric`` columns hold numbers, widest spread first. Only rows
    that can still beat a query's best so far are compared in full: those of its
    categories, near it in the first column, and near it in the first few.
    """
    kinds, which = np.unique(rows[:, numeric:], axis=0, return_inverse=True)
    which = which.ravel()
    for n, kind in enumerate(kinds):
        part = rows[which == n, :numeric]
        part = part[np.argsort(part[:, 0])]
        apart = (queries[:, numeric:] != kind).sum(1)
        mine = np.flatnonzero(best > apart)
        for start in range(0, len(mine), TOGETHER):
            at = mine[start : start + TOGETHER]
            some, room = queries[at, :numeric], best[at] - apart[at]
            reach = np.where(room >= 1, np.inf, room)
            low = np.searchsorted(part[:, 0], (some[:, 0] - reach).min())
            high = np.searchsorted(part[:, 0], (some[:, 0] + reach).max(), "right")
            i, j = np.nonzero(_maybe_nearer(some[:, :LEADING], part[low:high, :LEADING], room))
            sums = np.minimum(np.abs(some[i] - part[low + j]), 1).sum(1)
            np.minimum.at(best, at[i], sums + apart[at[i]])


def _maybe_nearer(some: np.ndarray, rows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Which rows (across) may differ from which queries (down) by less than ``room`` in sum; never misses one.

    Differences are counted in whole steps of a small part of the room, so that
    they fit in 16 bits. Rounding moves each by one step at most, and cutting
    far values only brings them nearer.
    """
    scale, middle = STEPS / max(min(room.max(), 1), 1e-300), np.median(some, 0)
    some, rows = (np.ascontiguousarray(np.clip(np.rint((x - middle) * scale), -16_000, 16_000).astype(np.int16).T) for x in (some, rows))
    total, one = np.zeros((some.shape[1], rows.shape[1]), np.int16), np.empty((some.shape[1], rows.shape[1]), np.int16)
    for a, b in zip(some, rows):
        np.subtract(a[:, None], b[None], out=one)
        np.abs(one, out=one)
        np.minimum(one, STEPS, out=one)
        total += one
    return total <= np.minimum(np.ceil(room * scale) + LEADING, 32_767).astype(np.int16)[:, None]


def _search(real: DataFrame, queries: np.ndarray, numeric: int) -> np.ndarray:
    """Nearest distances of the queries to all of ``real(codes)``, in blocks of queries: the mean over all columns of differences cut at 1."""
    out, width = np.empty(len(queries)), queries.shape[1]
    spread = np.minimum(np.abs(queries - np.median(queries, 0)), 1).mean(0)
    columns = np.r_[np.argsort(-spread[:numeric], kind="stable"), numeric:width]
    queries = queries[:, columns]
    # Neighbours in the first column stand together, so that they are compared with the same rows.
    order = np.lexsort([queries[:, 0], *queries[:, numeric:].T])
    for low in range(0, len(queries), QUERY_BLOCK):
        here = order[low : low + QUERY_BLOCK]
        shared = real.sparkSession.sparkContext.broadcast(queries[here])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best, size = np.full(len(shared.value), np.inf), FIRST_ROWS
            for batch in batches:
                rows, first = _matrix(batch.column(0))[:, columns] if batch.num_rows else np.empty((0, width)), 0
                while first < len(rows):
                    _improve(best, shared.value, rows[first : first + size], numeric)
                    first, size = first + size, min(2 * size, MOST_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(best))), pa.array(best / width)], names=["query", "distance"])

        found = real.mapInArrow(run, "query long, distance double").groupBy("query").agg(F.min("distance").alias("distance")).toArrow()
        out[here[found["query"].to_numpy()]] = found["distance"].to_numpy()
        shared.destroy()
    return out


def _quantile(distances: np.ndarray, others: int, rank: int, whole: bool) -> tuple[float, bool]:
    """The ``rank``-th smallest distance of ``others`` rows, from those drawn (sorted), and whether it is proven."""
    n = len(distances)
    share = rank / others
    value = distances[min(max(math.ceil(share * n), 1), n) - 1]
    reach = CERTAINTY * math.sqrt(n * share * (1 - share)) + 1
    low, high = share * n - reach, share * n + reach
    if whole:
        return float(value), True
    proven = low >= 1 and high <= n and distances[int(high) - 1] <= value * (1 + TOLERANCE) and distances[int(low) - 1] * (1 + TOLERANCE) >= value
    return float(value), bool(proven)


def privacy_audit(real: DataFrame, synthetic: DataFrame, numeric: Sequence[str], categorical: Sequence[str], by: str = "run_id", key: str = "synth_id") -> DataFrame:
    """Copies of real rows and quantiles of the distance to the nearest one, for each run.

    The distance of two rows is the mean over the columns of: for numbers their
    difference as a share of the real range, at most 1; for categories 0 if
    equal, else 1. Two NULLs are equal, a NULL and a value differ by 1; NaN
    counts as NULL. Repeated real rows change nothing. Without real rows, both
    quantiles are NULL. Both are within ``TOLERANCE`` of the true ones, except
    where a quantile lies so close to a gap between distances that even
    ``LARGEST_DRAW`` drawn rows leave open on which side.
    """
    spark, columns = real.sparkSession, [*numeric, *categorical]
    real = clean_missing(real.select(*[col(c) for c in columns]))
    synthetic = clean_missing(synthetic.select(col(by).alias("_run"), col(key).alias("_key"), *[col(c) for c in columns]))
    row = real.agg(*[f(col(c).cast("double")).alias(f"{n}_{i}") for i, c in enumerate(numeric) for n, f in (("min", F.min), ("max", F.max))], F.count("*").alias("n")).first()
    codes = _codes(numeric, categorical, {c: (row[f"min_{i}"], row[f"max_{i}"]) for i, c in enumerate(numeric)}).alias("codes")

    r, s = real.alias("r"), synthetic.alias("s")
    equal = [F.col(f"s.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in columns]
    sizes = {x["_run"]: x["n"] for x in synthetic.groupBy("_run").agg(F.count("*").alias("n")).collect()}
    others = s.join(r, equal, "left_anti").select("_run", F.pmod(F.xxhash64("_key"), F.lit(1 << 40)).alias("_draw"), codes).persist()
    unlike = {x["_run"]: x["n"] for x in others.groupBy("_run").agg(F.count("*").alias("n")).collect()}
    copies = {run: size - unlike.get(run, 0) for run, size in sizes.items()}

    found = {run: np.zeros(0) for run in sizes}
    drawn = dict.fromkeys(sizes, 0)
    result: dict = {}
    open_runs = [run for run in sizes if row["n"]]
    while open_runs:
        limits = []
        for run in open_runs:
            left = max(sizes[run] - copies[run], 1)
            wanted = max(4 * len(found[run]), FIRST_DRAW)
            limits.append((run, drawn[run], (1 << 40) if wanted * 1.2 >= left else int(wanted / left * (1 << 40))))
        ranges = literal_table(spark, ["_run", "_low", "_high"], limits, {"_run": "long", "_low": "long", "_high": "long"})
        picked = others.join(F.broadcast(ranges), "_run").where("_draw >= _low and _draw < _high").select("_run", "codes").toArrow()
        runs = picked["_run"].to_numpy()
        distances = _search(real.select(codes), _matrix(picked["codes"].combine_chunks()), len(numeric)) if len(runs) else np.zeros(0)
        for run, _, high in limits:
            found[run], drawn[run] = np.sort(np.r_[found[run], distances[runs == run]]), high
            whole, size, same = high == 1 << 40, sizes[run], copies[run]
            ranks = [math.ceil(q * size) - same for q in QUANTILES]
            values = [(0.0, True) if rank <= 0 else _quantile(found[run], size - same, rank, whole) for rank in ranks]
            result[run] = [value for value, _ in values]
            if all(proven for _, proven in values) or len(found[run]) >= LARGEST_DRAW:
                open_runs.remove(run)
    others.unpersist()
    rows = [(run, sizes[run], copies[run], *result.get(run, (None, None))) for run in sorted(sizes)]
    names = [by, "n_synth", "n_copies", "p05_distance", "median_distance"]
    return spark.createDataFrame(rows, f"`{by}` long, n_synth long, n_copies long, p05_distance double, median_distance double").select(*names)
