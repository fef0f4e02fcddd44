"""Number of tokens of every text under a BPE model with byte fallback.

Distinct words of a block of texts are held as one ragged array of symbols. In
every round each word merges its lowest-ranked pair, all words at once, until
no word has a pair left; the symbols that survive are the tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm.byte_pair_codec import text_blocks
from twinrows.llm.merges import NEVER, MergeTable
from twinrows.llm.tables import read

SPACE = "▁"
BLOCK_CHARACTERS = 4_000_000
REMEMBERED_WORDS = 300_000


class PieceCounter:
    """Counts the tokens of texts as the model's own library would."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        symbols = {model.id_to_piece(i): i for i in plain}
        # Single characters take part in merges even where they are no pieces themselves.
        for character in sorted(set(chain.from_iterable(symbols))):
            symbols.setdefault(character, len(symbols) + model.get_piece_size())
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        levels = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        ranks = {piece: levels[score] for piece, score in scores.items() if len(piece) > 1}
        self.merges = MergeTable(symbols, ranks)
        # Merges of equal score go one at a time, from the left.
        self.tied = np.bincount([*ranks.values(), len(levels)]) > 1
        singles = sorted((ord(piece), number, number < model.get_piece_size()) for piece, number in symbols.items() if len(piece) == 1)
        self.characters, self.numbers, self.known = (np.array(x) for x in zip(*singles))
        # Words end before a space and at line feeds, as no piece crosses these.
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in symbols):
            raise ValueError("the model has pieces that run over the end of a word")
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.seen: dict[str, int] = {}

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each (non-empty) word."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        at = np.minimum(np.searchsorted(self.characters, text), len(self.characters) - 1)
        same = self.characters[at] == text
        symbols = np.where(same, self.numbers[at], -1).astype(np.int64)
        utf8 = 1 + (text > 0x7F).astype(np.int64) + (text > 0x7FF) + (text > 0xFFFF)
        tokens = np.where(same & self.known[at], 1, utf8)
        counts = np.zeros(len(words), np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        ranks, made = self._pairs(symbols, word)
        redo = np.zeros(len(words), bool)
        while len(word):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NEVER
            if done.any():
                counts[word[starts[done]]] = np.add.reduceat(tokens, starts)[done]
                rest = np.repeat(~done, lengths)
                word, symbols, tokens, ranks, made = (x[rest] for x in (word, symbols, tokens, ranks, made))
                lowest, lengths = lowest[~done], lengths[~done]
                if not len(word):
                    break
            one_by_one = self.tied[lowest] | redo[word[np.cumsum(lengths) - 1]]
            low = np.repeat(lowest, lengths)
            hits = np.flatnonzero(ranks == low)
            first = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            hits = hits[first | ~np.repeat(one_by_one, lengths)[hits]]
            follows = np.r_[False, np.diff(hits) == 1]
            if follows.any():
                place = np.arange(len(hits))
                hits = hits[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            symbols[hits], tokens[hits] = made[hits], 1
            stay = np.ones(len(word), bool)
            stay[hits + 1] = False
            applied = low[hits]
            moved = np.cumsum(stay)[hits] - 1
            word, symbols, tokens, ranks, made = (x[stay] for x in (word, symbols, tokens, ranks, made))
            for near, ok in ((moved, moved + 1 < len(word)), (moved - 1, moved > 0)):
                near, was = near[ok], applied[ok]
                ranks[near], made[near] = self._pairs(symbols, word, near)
                redo[word[near[ranks[near] < was]]] = True
            ranks[-1] = NEVER
        return counts

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(len(word) - 1) if at is None else at
        ranks, made = self.merges.find(symbols[at], symbols[at + 1])
        ranks = np.where((word[at] == word[at + 1]) & (symbols[at] >= 0) & (symbols[at + 1] >= 0), ranks, NEVER)
        return (np.r_[ranks, NEVER], np.r_[made, -1]) if len(at) == len(word) - 1 else (ranks, made)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an empty one has none."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        new = [word for word in dict.fromkeys(chain.from_iterable(split)) if word not in self.seen]
        if new:
            self.seen.update(zip(new, self.count_words(new).tolist()))
        return [sum(map(self.seen.__getitem__, words)) for words in split]


@lru_cache(1)
def _counter(name: str) -> PieceCounter:
    return PieceCounter(SparkFiles.get(name))


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every row of ``documents(doc_id, text)``, and whether it has more tokens than ``limit``.

    Neither begin nor end tokens are counted, and strings that look like
    special tokens are ordinary text. A null or empty text has no bytes and no
    tokens. Repeated rows stay; other columns are ignored.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            counts = [n for texts in text_blocks(batch.column(1), BLOCK_CHARACTERS) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_by_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table, to see what fits a context of 4,096 tokens.

    ``tokenizers`` is the folder of model files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, data_dir, "documents"), path)
