"""Toxicity by a small convolutional network over hashed word embeddings.

A word's vector is the sum of trained vectors for the whole word and for its
first letters, so inflected forms of a word resemble each other. Filters of
several widths slide over the words, each keeps its highest response in the
text, and these responses decide. Network, thresholds and the word counts that
tell languages apart are all fitted on every labelled text: learners train side
by side in Spark tasks, each on its share of the texts, and agree on their mean
after every round. Texts of any length are then scored whole.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm import byte_words
from twinrows.llm.tables import broadcast_if_small, read

BUCKETS, SIZE = 1 << 16, 16
WIDTHS, FILTERS = (1, 2, 3), 8
# A learner has about so many texts or bytes of text.
SHARE_TEXTS, SHARE_BYTES = 4000, 1 << 24
# Shares are kept and moved in pieces of about so many words, as every large record takes its size in memory several times.
SHARE_PIECE_WORDS = 1 << 15
# Most learners that one task serves in a round.
TASK_LEARNERS = 16
# All learners together take at least so many steps, and each reads its texts at least so many times; several learners agree after each round.
STEPS, BATCH, RATE = 600, 64, 0.08
PASSES, ROUNDS = 4, 20
BROADCAST_LABELS = 5_000_000
MOVE_UNIT, SQUARE_UNIT = 2.0**-20, 2.0**-30
# Of up to so many learners, the changes are added on the driver at once.
DIRECT_PARTS = 16
RAW_STEP = 2.0**-10
CALIBRATION_SHARE = 0.2
PIECE_WORDS = 50_000

# Small letters for capitals; 0 for every ASCII byte that is neither letter nor digit.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
_PREFIXES = (4, 6)


def word_ids(block: byte_words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (whole word, then its prefixes), and where each text's words begin (with the end as last entry)."""
    data = np.r_[_LETTERS[block.data], np.zeros(8, np.uint8)]
    solid = data > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.r_[False, solid[:-1]]))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.r_[solid[1:], False])) + 1
    lengths = ends - starts
    first, last = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    keys = []
    for k in range(8):
        inside = lengths > k
        first |= np.where(inside, data[starts + k], 0).astype(np.uint64) << np.uint64(8 * k)
        last |= np.where(inside, data[np.maximum(ends - 1 - k, 0)], 0).astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in _PREFIXES:
            keys.append(byte_words.mix(first + np.uint64(k)))
    keys.insert(0, byte_words.mix(byte_words.mix(first) + last + lengths.astype(np.uint64)))
    return np.stack([(key % np.uint64(BUCKETS)).astype(np.uint16) for key in keys], 1), np.searchsorted(starts, block.offsets)


class Words(NamedTuple):
    """Embedding rows of many texts' words, one text after the other, each followed by room for the widest filter."""

    ids: np.ndarray
    real: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, first: np.ndarray) -> Words:
        counts = np.diff(first)
        starts = first[:-1] + max(WIDTHS) * np.arange(len(counts))
        size = int(first[-1]) + max(WIDTHS) * len(counts)
        real = np.zeros(size, bool)
        real[np.arange(first[-1]) + np.repeat(starts - first[:-1], counts)] = True
        spread = np.zeros((size, ids.shape[1]), ids.dtype)
        spread[real] = ids
        return cls(spread, real, starts, starts + np.maximum(counts, 1))


def _pieces(ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    """The texts' words in groups that keep memory small, with the text and the first word of each piece; long texts come in overlapping pieces."""
    pieces = np.maximum(-(-np.diff(first) // PIECE_WORDS), 1)
    text = np.repeat(np.arange(len(pieces)), pieces)
    low = first[text] + PIECE_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    high = np.minimum(low + PIECE_WORDS + max(WIDTHS) - 1, first[text + 1])
    group = np.cumsum(high - low) // (2 * PIECE_WORDS)
    for here in np.split(np.arange(len(text)), np.flatnonzero(np.diff(group)) + 1):
        if len(here):
            yield text[here], low[here], Words.of(np.concatenate([ids[low[i] : high[i]] for i in here]), np.r_[0, np.cumsum(high[here] - low[here])])


class ToxicityModel(NamedTuple):
    """Trained weights; ``languages`` holds each language's log share of every whole-word bucket and ``thresholds`` its cut."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    languages: np.ndarray
    thresholds: np.ndarray

    def vectors(self, words: Words) -> np.ndarray:
        """One vector for each word; zeros after the end of a text."""
        return sum(self.embedding.take(words.ids[:, k], 0) for k in range(words.ids.shape[1])) * words.real[:, None]

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Every filter's response at every word."""
        out = np.zeros((len(vectors), len(WIDTHS) * FILTERS), np.float32)
        parts = iter(np.split(vectors @ np.concatenate([part for weights in self.filters for part in weights], 1), sum(WIDTHS), 1))
        for n, width in enumerate(WIDTHS):
            here = out[:, n * FILTERS : (n + 1) * FILTERS]
            for k in range(width):
                here[: len(vectors) - k] += next(parts)[k:]
        return out

    def strongest(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response in every text, and the word where it begins."""
        best = np.full((len(first) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
        at = np.zeros(best.shape, np.int64)
        for text, low, words in _pieces(ids, first):
            found = self.responses(self.vectors(words))
            for t, start, a, b in zip(text, low, words.starts, words.ends):
                place = found[a:b].argmax(0)
                value = found[a + place, np.arange(len(place))]
                at[t] = np.where(value > best[t], start + place, at[t])
                best[t] = np.maximum(best[t], value)
        return best, at

    def read(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's verdict on each text, before calibration, and the number of the language whose words it has."""
        best = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), np.float32)
        spoken = np.zeros((len(first) - 1, self.languages.shape[1]), np.float32)
        for text, _, words in _pieces(ids, first):
            bounds = np.stack([words.starts, words.ends], 1).ravel()
            np.maximum.at(best, text, np.maximum.reduceat(self.responses(self.vectors(words)), bounds)[::2])
            np.add.at(spoken, text, np.add.reduceat(self.languages[words.ids[:, 0]] * words.real[:, None], bounds)[::2])
        return best @ self.output[:-1] + self.output[-1], spoken.argmax(1)

    def scores(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of texts whose words begin at ``first``; 0.5 is the threshold of the text's language."""
        raw, spoken = self.read(ids, first)
        return 1 / (1 + np.exp(-np.clip(raw - self.thresholds[spoken], -500, 500)))


class Share(NamedTuple):
    """The labelled texts of one learner, or some neighbouring ones of them: their word ids one text after the other, where each text begins, labels (0/1) and numbers of languages (-1: unknown)."""

    number: int
    ids: np.ndarray
    first: np.ndarray
    labels: np.ndarray
    languages: np.ndarray

    def held(self, seed: int) -> np.ndarray:
        """The texts that only set thresholds; none of fewer than 50."""
        return (np.random.default_rng((seed, self.number)).random(len(self.labels)) < CALIBRATION_SHARE) & (len(self.labels) >= 50)

    def texts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of the chosen texts, and where each begins (with the end as last entry)."""
        parts = [self.ids[self.first[i] : self.first[i + 1]] for i in chosen]
        return np.concatenate([self.ids[:0], *parts]), np.cumsum([0, *map(len, parts)])


def _whole(pieces: Iterator[Share]) -> Iterator[Share]:
    """Each learner's share, put together from its pieces, which follow each other."""
    for number, own in groupby(pieces, lambda piece: piece.number):
        _, ids, first, labels, languages = zip(*own)
        yield Share(number, np.concatenate(ids), np.cumsum(np.concatenate([[0], *map(np.diff, first)])), np.concatenate(labels), np.concatenate(languages))


class Progress(NamedTuple):
    """What learners agree on between rounds: embedding, filters and output, and the squared slopes seen for each (one for each word of the embedding)."""

    weights: list[np.ndarray]
    squares: list[np.ndarray]

    @classmethod
    def start(cls, seed: int) -> Progress:
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.2, (BUCKETS, SIZE)).astype(np.float32)
        filters = [rng.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        output = np.r_[np.full(len(WIDTHS) * FILTERS, 0.3), -1].astype(np.float32)
        return cls([embedding, *filters, output], [np.full(a.shape, 1e-6, np.float32) for a in (embedding[:, :1], *filters, output)])

    def model(self) -> ToxicityModel:
        """The network so far, of one language and without a threshold."""
        return ToxicityModel(self.weights[0], self.weights[1:-1], self.weights[-1], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))

    def step(self, n: int, slope: np.ndarray, rows=slice(None)) -> None:
        squares = slope**2
        self.squares[n][rows] += squares if n else squares.mean(1, keepdims=True)
        self.weights[n][rows] -= RATE * slope / np.sqrt(self.squares[n][rows])

    def learn(self, ids: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        """One step down the slope of some texts' weighted logistic loss."""
        model = self.model()
        best, at = model.strongest(ids, first)
        best = np.maximum(best, 0)
        raw = best @ model.output[:-1] + model.output[-1]
        slope = ((1 / (1 + np.exp(-raw)) - labels) * weight / len(labels)).astype(np.float32)
        back = slope[:, None] * model.output[:-1] * (best > 0)
        self.step(-1, np.r_[slope @ best, slope.sum()])
        ids = np.concatenate([ids, np.zeros((1, ids.shape[1]), ids.dtype)])
        rows, slopes, changes = [], [], []
        for n, weights in enumerate(model.filters):
            here = slice(n * FILTERS, (n + 1) * FILTERS)
            change = np.zeros_like(weights)
            for k in range(len(weights)):
                places = at[:, here] + k
                inside = places < first[1:, None]
                words = ids[np.where(inside, places, 0)]
                vectors = model.embedding[words].sum(2) * inside[..., None]
                change[k] = np.einsum("tfs,tf->sf", vectors, back[:, here])
                moved = (back[:, here, None] * weights[k].T)[inside]
                for column in words[inside].T:
                    rows.append(column)
                    slopes.append(moved)
            changes.append(change)
        for n, change in enumerate(changes, 1):
            self.step(n, change)
        rows = np.concatenate(rows)
        if len(rows):
            order = np.argsort(rows, kind="stable")
            rows, begins = np.unique(rows[order], return_index=True)
            self.step(0, np.add.reduceat(np.concatenate(slopes)[order], begins), rows)


def _sum(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    return [x + y for x, y in zip(a, b)]


def _packed(arrays: list[np.ndarray]) -> bytes:
    """Arrays on their way between tasks; most of their rows are zeros."""
    return zlib.compress(pickle.dumps(arrays), 1)


def _unpacked(packed: bytes) -> list[np.ndarray]:
    return pickle.loads(zlib.decompress(packed))


def _changes(pieces: Iterator[Share], shared: Broadcast, steps: range, weights: tuple[float, float], seed: int) -> Iterator[list[np.ndarray]]:
    """Let each share's learner go on from the ``shared`` progress on its own; sum up their changes, and how many learners changed each row of an array."""
    total = None
    for share in _whole(pieces):
        own = np.flatnonzero(~share.held(seed))
        if not len(own):
            continue
        before = Progress(*shared.value)
        now = Progress(*([a.copy() for a in arrays] for arrays in before))
        rng = np.random.default_rng((seed, share.number, 1))
        order = np.concatenate([rng.permutation(own) for _ in range(-(-steps.stop * BATCH // len(own)))])
        for n in steps:
            chosen = order[n * BATCH : (n + 1) * BATCH]
            now.learn(*share.texts(chosen), share.labels[chosen], np.take(weights, share.labels[chosen]))
        # Whole numbers of a unit have the same sum in any order.
        moved = [np.rint((a - b) / np.float32(MOVE_UNIT)).astype(np.int32) for a, b in zip(now.weights, before.weights)]
        seen = [np.rint((a - b) / np.float32(SQUARE_UNIT)).astype(np.int64) for a, b in zip(now.squares, before.squares)]
        changed = [(a != b).reshape(len(a), -1).any(1).astype(np.int32) for a, b in zip(now.squares, before.squares)]
        total = moved + seen + changed if total is None else _sum(total, moved + seen + changed)
    if total is not None:
        yield total


def _total(parts: RDD, learners: int) -> list[np.ndarray]:
    return _unpacked(parts.map(_packed).treeReduce(lambda a, b: _packed(_sum(_unpacked(a), _unpacked(b))), 1 if min(learners, parts.getNumPartitions()) <= DIRECT_PARTS else 2))


def _train(shares: RDD, learners: int, weights: tuple[float, float], seed: int) -> Progress:
    """Train on all shares at once; after each round every learner goes on from the mean of their changes."""
    progress = Progress.start(seed)
    rounds = ROUNDS if learners > 1 else 1
    most = max(STEPS // learners, PASSES * SHARE_TEXTS // BATCH)
    for n in range(rounds):
        steps = range(most * n // rounds, most * (n + 1) // rounds)
        shared = shares.context.broadcast(tuple(progress))
        found = _total(shares.mapPartitions(lambda part: _changes(part, shared, steps, weights, seed)), learners)
        shared.destroy()
        size = len(progress.weights)
        # A word that few learners met moves as far as these moved it.
        by = [np.maximum(n, 1).reshape(-1, *[1] * (a.ndim - 1)) for n, a in zip(found[2 * size :], progress.weights)]
        progress = Progress(
            [(a + MOVE_UNIT * move / n).astype(np.float32) for a, move, n in zip(progress.weights, found, by)],
            [(a + SQUARE_UNIT * move / n).astype(np.float32) for a, move, n in zip(progress.squares, found[size:], by)],
        )
    return progress


def _threshold(raw: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The cut that tells most texts right, given how many clean and toxic ones have each raw score; in the middle of the widest gap if several do."""
    order = np.argsort(raw)
    raw, clean, toxic = np.r_[raw[order][0] - 2, raw[order], raw[order][-1] + 2], clean[order], toxic[order]
    wrong = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum(clean[::-1])[::-1], 0]
    gaps = np.where(wrong == wrong.min(), np.diff(raw), -1)
    return float(raw[:-1][gaps.argmax()] + gaps.max() / 2)


def _thresholds(counts: dict[tuple[int, int, int], int], languages: int) -> np.ndarray:
    """Each language's cut, from the number of texts by language, raw score (in steps of ``RAW_STEP``) and label."""

    def table(language: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells: dict[int, list[int]] = {}
        for (spoken, raw, label), n in counts.items():
            if language in (None, spoken):
                cells.setdefault(raw, [0, 0])[label] += n
        clean, toxic = np.array(list(cells.values())).reshape(-1, 2).T
        return np.array(list(cells)) * RAW_STEP, clean, toxic

    cuts = np.full(languages, _threshold(*table(None)) if counts else 0.0)
    for n in range(languages):
        raw, clean, toxic = table(n)
        # A language with few labelled texts takes the general threshold.
        if toxic.sum() >= 10 and clean.sum() >= 10:
            cuts[n] = _threshold(raw, clean, toxic)
    return cuts


def _gathered(names: list[str]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Turn the rows of one learner into the pieces of its share, each document and label once."""

    def gather(key: tuple, rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows, [(name, "ascending") for name in ("doc_id", "toxic", "text", "lang")])
        doc, label = rows["doc_id"].take(order).to_numpy(), rows["toxic"].take(order).to_numpy()
        rows = rows.take(order.filter(pa.array(np.r_[True, (doc[1:] != doc[:-1]) | (label[1:] != label[:-1])])))
        found = [word_ids(block) for chunk in rows["text"].chunks for block in byte_words.blocks(chunk)]
        first = np.cumsum(np.concatenate([[0], *(np.diff(first) for _, first in found)]), dtype=np.int64)
        languages = pc.fill_null(pc.index_in(rows["lang"], pa.array(names, pa.string())), -1)
        ids, labels, languages = np.concatenate([ids for ids, _ in found]), rows["toxic"].to_numpy(), languages.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(first[:-1] // SHARE_PIECE_WORDS)) + 1).tolist(), len(labels)]
        pieces = []
        for low, high in zip(cuts, cuts[1:]):
            parts = ids[first[low] : first[high]], first[low : high + 1] - first[low], labels[low:high], languages[low:high]
            columns = [pa.array([key[0].as_py()], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in parts)]
            pieces.append(pa.RecordBatch.from_arrays(columns, names=["number", "ids", "first", "labels", "languages"]))
        return pa.Table.from_batches(pieces)

    return gather


def _share(number: int, ids: bytes, first: bytes, labels: bytes, languages: bytes) -> Share:
    words = np.frombuffer(ids, np.uint16).reshape(-1, 1 + len(_PREFIXES))
    return Share(number, words, np.frombuffer(first, np.int64), np.frombuffer(labels, np.int32), np.frombuffer(languages, np.int32))


def fit(documents: DataFrame, labels: DataFrame, seed: int = 7) -> ToxicityModel | None:
    """Learn from all ``labels(doc_id, toxic)`` of ``documents(doc_id, text, lang)``.

    The texts are dealt to learners by a hash of their id; with more texts there
    are more learners, not longer ones. A fifth of the texts only sets the
    thresholds. The language only groups texts when thresholds are set; it is not
    an input of the score. Rows with a null id or a label other than 0 and 1 are
    not used. Without documents of both labels there is no model.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "toxic").where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    # Broadcast labels spare a shuffle of all the texts that have none.
    labels = broadcast_if_small(labels, BROADCAST_LABELS)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    texts = documents.join(labels, "doc_id")
    sizes = documents.select("doc_id", "lang", F.octet_length("text").alias("bytes")).join(labels, "doc_id")
    groups = sizes.groupBy("lang", "toxic").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).collect()
    count = [sum(r["n"] for r in groups if r["toxic"] == label) for label in (0, 1)]
    if not all(count):
        return None
    names = sorted({r["lang"] for r in groups} - {None}) or [""]
    learners = math.ceil(max(sum(count) / SHARE_TEXTS, sum(r["bytes"] or 0 for r in groups) / SHARE_BYTES))
    # Every core has equally many learners, as each round waits for the slowest task.
    cores = documents.sparkSession.sparkContext.defaultParallelism
    parts = min(learners, cores * math.ceil(learners / (cores * TASK_LEARNERS)))
    dealt = texts.withColumn("number", F.pmod(F.xxhash64("doc_id"), F.lit(learners)).cast("int")).repartitionById(parts, "number").groupBy("number")
    packed = dealt.applyInArrow(_gathered(names), "number int, ids binary, first binary, labels binary, languages binary").rdd
    # Every round reads the texts once from start to end, which needs no memory for all of them.
    shares = packed.map(lambda row: _share(*row)).persist(StorageLevel.DISK_ONLY)

    def spoken_words(part: Iterator[Share]) -> Iterator[list[np.ndarray]]:
        total = None
        for share in part:
            total = np.zeros((len(names), BUCKETS), np.int64) if total is None else total
            language = np.repeat(share.languages, np.diff(share.first))
            for n in range(len(names)):
                total[n] += np.bincount(share.ids[language == n, 0], minlength=BUCKETS)
        if total is not None:
            yield [total]

    words = _total(shares.mapPartitions(spoken_words), learners)[0].T + 0.5
    # Texts of either label weigh the same in total.
    model = _train(shares, learners, (0.5 * sum(count) / count[0], 0.5 * sum(count) / count[1]), seed).model()
    model = model._replace(languages=np.log(words / words.sum(0)).astype(np.float32))
    shared = shares.context.broadcast(tuple(model))

    def held_scores(share: Share) -> Iterator[tuple[tuple[int, int, int], int]]:
        held = np.flatnonzero(share.held(seed))
        raw, spoken = ToxicityModel(*shared.value).read(*share.texts(held))
        return Counter(zip(spoken.tolist(), np.rint(raw / RAW_STEP).astype(int).tolist(), share.labels[held].tolist())).items()

    cuts = _thresholds(shares.mapPartitions(_whole).flatMap(held_scores).reduceByKey(int.__add__).collectAsMap(), len(names))
    shared.destroy()
    shares.unpersist()
    return model._replace(thresholds=cuts)


def scorer(spark: SparkSession, model: ToxicityModel | None) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity (0 to 1). Null and empty texts score as a text without words; without a model all score 0."""
    if model is None:
        return lambda text: F.lit(0.0)
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        network = ToxicityModel(*shared.value)
        return pa.array(np.concatenate([np.zeros(0), *(network.scores(*word_ids(block)) for block in byte_words.blocks(texts))]))

    return lambda text: score(text.cast("string"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from four fifths of its labels; the rest is held out."""
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(documents, read(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
