"""Text quality by a vote of the most similar labelled documents.

Texts become latent-semantic vectors: weighted counts of character trigrams, of
trigrams of character classes and of repeated words, projected on the main
directions of a labelled sample. Every document's vector is multiplied with
those of the whole sample, in blocks, and its nearest neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm import byte_words
from twinrows.llm.tables import in_training_part, read

TRIGRAMS, FORMS = 2048, 1024
TERMS = TRIGRAMS + FORMS + 1
GROUPS = (slice(0, TRIGRAMS), slice(TRIGRAMS, TERMS))
SAMPLE_PER_LABEL = 1500
DIRECTIONS, NEIGHBOURS = 64, 25
ACCEPTED = 0.7

# Small letters, capitals, digits and bytes of other alphabets are a class each; every other byte is its own.
_CLASSES = np.arange(256)
for _low, _high in ((b"a", b"z"), (b"A", b"Z"), (b"0", b"9")):
    _CLASSES[_low[0] : _high[0] + 1] = _low[0]
_CLASSES[128:] = 128


def term_counts(block: byte_words.Block) -> np.ndarray:
    """How often each (hashed) term occurs in each text of the block."""
    lengths = np.diff(block.offsets)
    texts = np.repeat(np.arange(len(lengths)), lengths)
    inside = texts[2:] == texts[:-2]
    rows = texts[2:][inside] * TERMS
    counts = np.zeros(len(lengths) * TERMS)
    for codes, first, size in ((block.data.astype(np.uint32), 0, TRIGRAMS), (_CLASSES.astype(np.uint32)[block.data], TRIGRAMS, FORMS)):
        codes = ((codes[:-2] * 65599 + codes[1:-1]) * 65599 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(rows + first + codes[inside] % size, minlength=len(counts))
    counts = counts.reshape(-1, TERMS)
    words, first = byte_words.words(block)
    again = np.r_[0, np.cumsum(np.r_[False, words[1:] == words[:-1]][: len(words)])]
    counts[:, -1] = again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]
    return counts.astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class QualityModel(NamedTuple):
    """Term weights, main directions, and the labelled vectors that vote."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled documents; 0 for a text without terms."""
        near = np.maximum(self.embed(counts) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        # The power makes close neighbours count for more than distant ones.
        weight = np.take_along_axis(near, best, 1).astype(np.float64) ** 8
        return np.clip((weight * self.labels[best]).sum(1) / np.maximum(weight.sum(1), 1e-300), 0, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = np.sqrt(counts) * weights
    return np.hstack([_unit(out[:, group]) for group in GROUPS])


def fit_counts(counts: np.ndarray, labels: np.ndarray, seed: int = 3) -> QualityModel:
    """A model from the term counts and 0/1 labels of a sample."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    terms = _weighted(counts, weights)
    # Main directions by subspace iteration.
    basis = np.random.default_rng(seed).normal(size=(TERMS, DIRECTIONS)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    return QualityModel(weights, basis, _unit(terms @ basis), labels.astype(np.float64))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_words.blocks(batch.column(1)):
            counts = [row.tobytes() for row in term_counts(block)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(counts)), pa.array(counts, pa.binary())], names=["doc_id", "counts"])


def fit(documents: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from ``labels(doc_id, quality)`` of ``documents(doc_id, text)``.

    At most ``sample_per_label`` documents of each label are used, picked by a
    hash of their id, so that model and driver memory stay small at any size.
    Rows with a null id or a label other than 0 and 1 are not used. Without any
    labelled document the model scores every text 0.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "quality").where("doc_id is not null")
    picks = [labels.where(F.col("quality") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label) for value in (0, 1)]
    sample = F.broadcast(picks[0].union(picks[1]))
    counted = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample.select("doc_id"), "doc_id", "left_semi")
    rows = counted.mapInArrow(_count_rows, "doc_id long, counts binary").join(sample, "doc_id").select("doc_id", "quality", "counts").dropDuplicates(["doc_id", "quality"]).toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.zeros(1))
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, TERMS)
    return fit_counts(counts, rows["quality"].to_numpy())


def scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to its score (0 to 1; higher: better text). A null or empty text scores 0."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        voters = QualityModel(*shared.value)
        return pa.array(np.concatenate([np.zeros(0), *(voters.scores(term_counts(block)) for block in byte_words.blocks(texts))]))

    return lambda text: score(text.cast("string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from three quarters of its labels; the rest is held out."""
    documents = read(spark, data_dir, "documents")
    model = fit(documents, read(spark, data_dir, "labels").where(in_training_part()))
    scored = documents.select("doc_id", F.coalesce(~in_training_part(), F.lit(False)).alias("held_out"), scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
