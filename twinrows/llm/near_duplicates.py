"""Near-duplicate documents by b-bit MinHash.

Every text is reduced to the minima of ``HASHES`` hash functions over its
shingles. Minima taken in bands find candidates; only the low ``BITS`` bits of
each minimum are kept, packed into a few longs. Counting equal groups of bits
of two signatures, less the share that agrees by chance, estimates their
similarity and drops hopeless candidates. The rest is decided on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm import byte_words
from twinrows.llm.components import connected_components
from twinrows.llm.tables import broadcast_if_small, read, stored

HASHES = 512
BANDS, ROWS = 25, 5
BITS = 2
PACKED = HASHES * BITS // 64

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)

_SKETCH = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))]
    + [(f"bits{i}", pa.int64()) for i in range(PACKED)]
)
_SKETCH_DDL = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, " + ", ".join(f"bits{i} long" for i in range(PACKED))
_BITS = [f"bits{i}" for i in range(PACKED)]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each (non-empty) set: one row per set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = np.concatenate(sets).astype(np.uint32)
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts)
    return out


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, packed into ``PACKED`` longs a row."""
    per_long = 64 // BITS
    low = (byte_words.mix(least.astype(np.uint64)) & np.uint64(2**BITS - 1)).reshape(len(least), PACKED, per_long)
    return (low << (np.arange(per_long, dtype=np.uint64) * np.uint64(BITS))).sum(2, dtype=np.uint64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of ``ROWS`` minima; equal keys make two texts candidates."""
    bands = least[:, : BANDS * ROWS].astype(np.uint64).reshape(len(least), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        key = byte_words.mix(key * np.uint64(31) + bands[:, :, k])
    return key


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_words.blocks(batch.column(1)):
            sets = byte_words.shingle_sets(block)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            marks = np.zeros((len(sets), 2), np.uint64)
            bits, bands = np.zeros((len(sets), PACKED), np.uint64), [None] * len(sets)
            if len(some):
                full = [sets[i] for i in some]
                starts = np.cumsum([0, *sizes[some][:-1]])
                values = np.concatenate(full)
                marks[some, 0] = np.add.reduceat(values, starts)
                marks[some, 1] = np.add.reduceat(byte_words.mix(values), starts)
                least = minima(full)
                bits[some] = packed_bits(least)
                for i, keys in zip(some.tolist(), band_keys(least).view(np.int64)):
                    bands[i] = keys
            ids = batch.column(0).slice(block.first, len(sets))
            columns = [ids, sizes, *marks.view(np.int64).T, bands, *bits.view(np.int64).T]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SKETCH)], schema=_SKETCH)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_words.blocks(batch.column(1)):
            sets = [s.view(np.int64) for s in byte_words.shingle_sets(block)]
            ids = batch.column(0).slice(block.first, len(sets))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def estimated_similarity(left: list[Column], right: list[Column]) -> Column:
    """Share of equal minima, from the low bits of both signatures, corrected for bits that agree by chance."""
    lanes = F.lit(int("01" * 32, 2))
    differ = [a.bitwiseXOR(b) for a, b in zip(left, right)]
    unequal = reduce(lambda x, y: x + y, [F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(lanes)) for d in differ])
    chance = 2.0**-BITS
    return ((1 - unequal / HASHES) - chance) / (1 - chance)


def _least_estimate(similarity: float) -> float:
    """An estimate that a pair at the wanted similarity misses by chance less than once in a million times."""
    agree = similarity + (1 - similarity) / 2**BITS
    return similarity - 5 * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - 2.0**-BITS)


def _linked(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    ids = broadcast_if_small(stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared"))
    sets = documents.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_sets, "id long, shingles array<long>")
    sets = stored(sets.dropDuplicates(["id"]), "shingle-sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by ``percent`` of their union or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    result has a row for each input row: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether that is its own). A text without words, or
    null, has no shingles and no links. A row without an id is kept, has no
    component and takes no part. Rows that repeat an id with the same text get
    the same answer.

    Texts with equal sets are one class, and only its smallest id goes on. In
    a band's bucket every member is first compared with the one that meets most
    others over all bands, which is the text that the rest are copies of. So a
    bucket of n near copies costs n comparisons. Buckets that then still hold
    several components have the members outside their largest component
    compared with all others, so no link between candidates is lost.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = documents.where("doc_id is not null")
    sketches = stored(documents.mapInArrow(_sketches, _SKETCH_DDL), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(
        sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]).drop(*same), "firsts"
    )
    least = _least_estimate(percent / 100)
    keys = firsts.select("doc_id", F.explode("bands").alias("key"))

    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(shared, "key"), "buckets")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = members.join(met, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("b"))
    stars = members.join(centres, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    left, right = firsts.select("doc_id", *_BITS).alias("l"), firsts.select("doc_id", *_BITS).alias("r")
    close = estimated_similarity([F.col(f"l.{c}") for c in _BITS], [F.col(f"r.{c}") for c in _BITS]) >= least
    stars = stars.join(left, F.col("a") == F.col("l.doc_id")).join(right, F.col("b") == F.col("r.doc_id")).where(close).select("a", "b")
    links = stored(_linked(stored(stars, "candidates"), named, percent), "similar")
    found = connected_components(links)

    # Buckets whose members are not yet all in one component.
    members = members.select("key", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    members = members.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    sizes = members.groupBy("key", "component_id").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("component_id", F.struct("n", "component_id")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    split = stored(members.join(largest.drop("parts"), "key").join(firsts, "doc_id"), "split-buckets")
    outside, all_of = split.where("component_id <> largest").alias("l"), split.alias("r")
    apart = (F.col("l.key") == F.col("r.key")) & (F.col("l.component_id") != F.col("r.component_id"))
    once = (F.col("r.component_id") == F.col("r.largest")) | (F.col("l.doc_id") > F.col("r.doc_id"))
    # Two texts that share several buckets meet in the first of these only.
    first = F.array_min(F.array_intersect("l.bands", "r.bands")) == F.col("l.key")
    rest = outside.join(all_of, apart & once & close & first).select(F.greatest("l.doc_id", "r.doc_id").alias("a"), F.least("l.doc_id", "r.doc_id").alias("b")).distinct()
    more = _linked(stored(rest, "candidates"), named, percent)
    found = connected_components(stored(links.union(more), "similar"))

    out = sketches.select("doc_id", *same).join(classes, same, "left").join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
    own = F.coalesce("component_id", "first_id", "doc_id")
    return out.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(read(spark, data_dir, "documents"), percent=85)
