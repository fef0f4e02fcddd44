"""The language of a text, word by word.

A word seen in training counts with its log frequency in each language. Any
other word is judged by its character n-grams: the longest ones that training
has seen, or ever shorter ones where it has seen none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinrows.llm.tables import in_training_part, read

SAMPLE_PER_LANGUAGE = 500
WORDS_PER_LANGUAGE = 20_000
LONGEST = 4
UNKNOWN = "und"
REMEMBERED_WORDS = 400_000
WORD = re.compile(r"[^\W\d_]+")


class LanguageModel(NamedTuple):
    """For each language the log frequency of words and of n-grams (all lengths in one table)."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _grams(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


def fit_counts(counts: list[tuple[str, str, int]]) -> LanguageModel:
    """A model from ``(language, word, count)``."""
    languages = sorted({language for language, _, _ in counts})
    place = {language: i for i, language in enumerate(languages)}
    words: dict[str, np.ndarray] = {}
    grams: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST)]
    for language, word, count in counts:
        for table, keys in ((words, [word]), *((grams[n - 1], _grams(word, n)) for n in range(1, LONGEST + 1))):
            for key in keys:
                if key not in table:
                    table[key] = np.full(len(languages), 0.5, np.float32)
                table[key][place[language]] += count
    for table in (words, *grams):
        if table:
            totals = np.sum(list(table.values()), axis=0)
            for key, value in table.items():
                table[key] = np.log(value / totals)
    return LanguageModel(languages, words, {k: v for table in grams for k, v in table.items()})


def fit(documents: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, words_per_language: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``documents(doc_id, text, lang)``; rows without a language are not used.

    At most ``sample_per_language`` documents of each language are used, picked
    by a hash of their id, and of these the ``words_per_language`` most
    frequent words, so that the model stays small at any size.
    """
    known = documents.where("lang is not null").select(F.col("doc_id").cast("long"), F.col("lang").cast("string"))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = known.withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_per_language).drop("place")
    texts = documents.select("doc_id", "lang", F.col("text").cast("string")).join(F.broadcast(sample.distinct()), ["doc_id", "lang"], "left_semi")
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    often = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counts = counts.withColumn("place", F.row_number().over(often)).where(F.col("place") <= words_per_language)
    return fit_counts(sorted(map(tuple, counts.select("lang", "word", "count").collect())))


class Guesser:
    """Applies a model to texts and remembers the values of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.nothing = np.zeros(len(model.languages), np.float32)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.values = np.zeros((1024, len(self.nothing)), np.float32)

    def word(self, word: str) -> np.ndarray:
        """Log frequency of the word in each language, by the word itself or by its n-grams."""
        known = self.model.words.get(word)
        if known is not None:
            return known
        for length in range(min(LONGEST, len(word) + 2), 0, -1):
            found = [g for g in map(self.model.grams.get, _grams(word, length)) if g is not None]
            if found:
                return sum(found) / len(found)
        return self.nothing

    def guess(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share among all; ``und`` and 0 where there is no letter."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        split = [WORD.findall(text.lower()) for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(split)) if word not in self.numbers]
        have, need = len(self.numbers), len(self.numbers) + len(new)
        if need > len(self.values):
            self.values = np.vstack([self.values, np.zeros((max(need, 2 * len(self.values)) - len(self.values), len(self.nothing)), np.float32)])
        self.numbers.update(zip(new, range(have, need)))
        for number, word in enumerate(new, have):
            self.values[number] = self.word(word)
        languages, shares = [], np.zeros(len(texts))
        for i, words in enumerate(split):
            if not self.model.languages or not any(any(map(str.isalpha, word)) for word in words):
                languages.append(UNKNOWN)
                continue
            total = self.values[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
            best = int(total.argmax())
            languages.append(self.model.languages[best])
            shares[i] = 1 / np.exp(np.maximum(total - total[best], -700)).sum()
        return languages, shares


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``documents(doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = Guesser(LanguageModel(*shared.value))
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                languages, shares = guesser.guess([text.as_py() or "" for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(shares)], names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text in ``documents``, learned from three quarters of the table; the rest is held out."""
    documents = read(spark, data_dir, "documents")
    model = fit(documents.where(in_training_part()))
    return predict(documents, model).select("doc_id", F.coalesce(~in_training_part(), F.lit(False)).alias("held_out"), "lang_pred", "score")
