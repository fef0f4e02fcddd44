"""Byte-level BPE: texts to token ids and back.

The distinct new words of a block of texts are encoded together. An inverted
index lists, for every merge, the places where its pair stands; merges are
replayed in rank order over all words at once, and each only looks again at the
neighbours of what it changed. A task remembers the words that it has met.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm.merges import NEVER, MergeTable, alternate, gather
from twinrows.llm.tables import read

# The split pattern that belongs to the vocabulary's rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ranges of letters and of digits that Unicode got after version 16. The vocabulary's own library, which follows 16, takes them for other signs.
LATER_LETTERS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A
11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
323B0-33479 3D000-3FC3F
"""
LATER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
RUNS = re.compile(r"\s\s")
BLOCK_CHARACTERS = 1_000_000
BLOCK_TOKENS = 500_000
REMEMBERED_WORDS = 200_000


def _word_pattern() -> regex.Pattern:
    """The split pattern with the letters and digits that the vocabulary's own library knows."""
    pattern = PATTERN
    for kind, later in ((r"\p{L}", LATER_LETTERS), (r"\p{N}", LATER_NUMBERS)):
        ranges = "".join(regex.sub("[0-9A-F]+", lambda code: chr(int(code[0], 16)), later).split())
        pattern = pattern.replace(kind, f"[{kind}--[{ranges}]]")
    return regex.compile(pattern, regex.V1)


WORDS = _word_pattern()
# Finds the same words in texts of ASCII characters, and faster.
ASCII_WORDS = regex.compile(PATTERN)


def _numbering() -> defaultdict:
    """Numbers new keys from 0 as they are asked for."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _chunks(text: str) -> list[str]:
    """The text cut before single spaces, where a word always begins; left whole if white space runs on or it holds NUL."""
    if "\0" in text or RUNS.search(text):
        return [text]
    return text.replace(" ", "\0 ").split("\0")


class Vocabulary:
    """Token ranks read from a file with a base64 token and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.merges = MergeTable(self.ranks, {token: rank for token, rank in self.ranks.items() if len(token) > 1})
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.cumsum([0, *map(len, tokens)])
        self._forget()

    def _forget(self) -> None:
        self.words, self.word_ids, self.word_starts = _numbering(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, as a ragged array: all ids, and where each word's begin (with the end as last entry)."""
        starts = np.cumsum([0, *map(len, words)])
        symbols = self.single[np.frombuffer(b"".join(words), np.uint8)]
        size = len(symbols)
        following, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        following[starts[1:][starts[1:] > 0] - 1] = -1
        before[starts[:-1][starts[:-1] < size]] = -1
        ranks = np.full(size, NEVER, np.int32)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        early = []

        def look(at: np.ndarray) -> np.ndarray:
            at = at[following[at] >= 0]
            found = self.merges.find(symbols[at], symbols[following[at]])[0]
            ranks[at] = found
            at, found = at[found < NEVER], found[found < NEVER]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for rank, places in zip(found[np.r_[0, cuts]].tolist() if len(found) else [], np.split(at, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places)
            return at[found < last]

        last = -1
        look(np.arange(size))
        while queue:
            last = heapq.heappop(queue)
            places = index.pop(last)
            at = np.sort(np.concatenate(places))
            at = at[ranks[at] == last]
            if not len(at):
                continue
            at = alternate(at, np.r_[False, following[at[:-1]] == at[1:]])
            right = following[at]
            after = following[right]
            symbols[at], symbols[right], ranks[right] = last, -1, NEVER
            ranks[at] = NEVER
            following[at] = after
            before[after[after >= 0]] = at[after >= 0]
            left = before[at]
            left = left[(left >= 0) & np.r_[True, left[1:] != at[:-1]]]
            if len(sooner := look(np.concatenate([left, at]))):
                early.append(sooner)
        whole = symbols >= 0
        ends = np.r_[0, np.cumsum(whole)][starts]
        ids = symbols[whole]
        if early:
            # A merge made a pair of lower rank than its own: order within the word matters, so merge one by one.
            parts = np.split(ids, ends[1:-1])
            for word in np.unique(np.searchsorted(starts, np.concatenate(early), "right") - 1).tolist():
                parts[word] = self.encode_word(words[word])
            ids, ends = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, ends

    def encode_word(self, word: bytes) -> np.ndarray:
        """Ids of one word, by merging the leftmost pair of lowest rank until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return np.array([self.ranks[p] for p in parts], np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        chunks, words, known = _numbering(), self.words, len(self.words)
        found = [np.fromiter(map(chunks.__getitem__, _chunks(text)), np.int64) for text in texts]
        split, ends = [], [0]
        for chunk in chunks:
            if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
                split.append(words[chunk])
            else:
                split.extend(map(words.__getitem__, (ASCII_WORDS if chunk.isascii() else WORDS).findall(chunk)))
            ends.append(len(split))
        if len(words) > known:
            ids, starts = self.encode_words([word.encode() for word in islice(words, known, None)])
            self.word_starts = np.r_[self.word_starts, starts[1:] + len(self.word_ids)]
            self.word_ids = np.r_[self.word_ids, ids]
        ids, lengths = gather(self.word_ids, self.word_starts, np.array(split, np.int64))
        starts = np.r_[0, np.cumsum(lengths)][ends]
        ids, lengths = gather(ids, starts, np.concatenate(found))
        sums = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum([0, *map(len, found)])
        return ids, np.diff(sums[ends])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for, put together in pieces of ``BLOCK_TOKENS``."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        pieces, sizes = [np.zeros(0, np.uint8)], np.zeros(len(ids) + 1, np.int32)
        for low in range(0, len(ids), BLOCK_TOKENS):
            text, lengths = gather(self.text, self.starts, ids[low : low + BLOCK_TOKENS])
            pieces.append(text)
            sizes[low + 1 : low + 1 + len(lengths)] = lengths
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int32)[np.r_[0, np.cumsum(counts)]]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(pieces))])


@lru_cache(1)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _shipped(spark: SparkSession, path: str) -> str:
    """Send the rank file to every executor; its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def text_blocks(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters; null counts as empty."""
    block, held = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def _lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids, pa.int32()))


def encode(documents: DataFrame, ranks_path: str, with_bytes: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids) of every row of ``documents(doc_id, text)``.

    ``ranks_path`` names a file of token ranks on the machine that starts the
    job. Special tokens are not recognised: their strings are ordinary text.
    A null or empty text has an empty array. Repeated rows stay; other columns
    are ignored. ``with_bytes`` also decodes the ids again, as ``decode`` does,
    while the vocabulary is at hand.
    """
    name = _shipped(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            first = 0
            for texts in text_blocks(batch.column(1), BLOCK_CHARACTERS):
                columns = {"doc_id": batch.column(0).slice(first, len(texts)), "ids": _lists(*vocabulary.encode(texts))}
                if with_bytes:
                    columns["bytes"] = vocabulary.decode(columns["ids"])
                yield pa.RecordBatch.from_pydict(columns)
                first += len(texts)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>" + ", bytes binary" * with_bytes)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with ``bytes``, the UTF-8 text that the ids stand for. Null ids give no bytes."""
    name = _shipped(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column(1))], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def digests(decoded: DataFrame) -> DataFrame:
    """Number of tokens of each document, with SHA-256 digests of its ids and of its decoded bytes."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; digests show that nothing is lost.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digests(encode(read(spark, data_dir, "documents"), path, with_bytes=True))
