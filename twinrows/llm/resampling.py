"""Importance resampling towards a target: documents whose word sequences are typical of the target's texts.

Features are all runs of one to three neighbouring words, hashed into buckets.
Once separators are single spaces, a regular expression that may match
overlapping places finds the runs at every word. A bucket gains what its share
in the target exceeds that in the corpus (as a logarithm), a document weighs
the sum over its features, and adding Gumbel noise to the weights turns the
highest ones into a weighted random draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from twinrows.llm.tables import read, stored

BUCKETS = 10_000
LEAST_WORDS = 20

_SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# From the start of a word: it, and up to two more.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]+)( [^ ]+)?( [^ ]+)?")


def feature_hashes(text: str) -> Iterator[int]:
    """CRC-32 of each run of one to three words, for every word in turn."""
    words = _SEPARATORS.sub(b" ", text.encode().translate(_SMALL)).strip()
    for run in _RUNS.finditer(words, overlapped=True):
        one, two, three = run.groups()
        value = zlib.crc32(one)
        yield value
        if two:
            value = zlib.crc32(two, value)
            yield value
            if three:
                yield zlib.crc32(three, value)


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.fromiter(feature_hashes(text.as_py() or ""), np.uint32) % BUCKETS for text in batch.column(1)]
        buckets = pa.array([f.astype(np.uint16).tobytes() for f in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), buckets], names=["doc_id", "buckets"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for row in batch.column(0):
            total += np.bincount(np.frombuffer(row.as_buffer(), np.uint16), minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])


def hashed(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``buckets``, the bucket of each feature as two bytes, of every row of ``documents(doc_id, text)``. A null text has none."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_bucket_rows, "doc_id long, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    parts = features.select("buckets").mapInArrow(_counted, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths of a natural logarithm, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weights(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the sum of the gains of a document's features."""
    shared = features.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_buffer(), np.uint16) for row in batch.column(1)]
            columns = [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array([int(shared.value[f].sum()) for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of seed and id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def draw(weighted: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``weighted(doc_id, n_features, weight)`` with ``score`` and ``rank``.

    Of the N documents with at least ``LEAST_WORDS`` words, ``percent`` of a
    hundred with the highest scores have a rank (from 1; ties go to the smaller
    id); it is null for all others. Rows are ranged over partitions by score and
    numbered there, so no task sees them all.
    """
    # A text of n > 1 words has n + (n - 1) + (n - 2) features.
    scored = weighted.select("*", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"), (F.col("n_features") >= 3 * LEAST_WORDS - 3).alias("drawable"))
    order = [F.col("drawable").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranged = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id is made of the partition's number and the row's place in it.
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ranged-scores")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(2**33 - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("drawable").alias("n"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("part", before.alias("before"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + row + 1
    numbered = placed.withColumn("part", part).join(F.broadcast(sizes), "part")
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """A weighted draw of ``documents(doc_id, text)`` towards the texts of ``target(text)``.

    The result has every row's ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (null where not drawn). A null or empty text has no
    features and weighs 0. Repeated rows each count and may each be drawn;
    other columns are ignored.
    """
    features = stored(hashed(documents), "features")
    goal = hashed(target.select(F.lit(0).alias("doc_id"), "text"))
    return draw(weights(features, gains(bucket_counts(features), bucket_counts(goal))), percent, seed)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent of the whole ``documents`` table, drawn towards the texts of ``benchmark``."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
