"""From raw documents to token ids: drop poor texts, near copies and test items, hide secrets, encode.

``run`` applies the stages to the ``documents`` table of a folder. Each
stage's result is written to the session's shared checkpoint folder, and the
next stage reads it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm import byte_pair_codec, contamination, near_duplicates, quality, secrets
from twinrows.llm.tables import broadcast_if_small, in_training_part, read, stored

LEAST_QUALITY = 0.5
LEAST_ITEM_WORDS = 5


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their labelled neighbours call good. Null and empty texts go."""
    model = quality.fit(docs, read(spark, sf_dir, "labels").where(in_training_part()))
    return docs.where(quality.scorer(spark, model)(F.col("text")) >= LEAST_QUALITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    A row that repeats an id and its text goes. Rows that share an id but not
    the text can't be told apart by id, so they all stay, as do rows without an id.
    """
    text = F.xxhash64("text")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), (F.min(text) != F.max(text)).alias("differ"))
    repeated = stored(ids.where("n > 1"), "repeated-ids")
    unclear, repeated = broadcast_if_small(repeated.where("differ").select("doc_id")), broadcast_if_small(repeated.select("doc_id"))
    groups = near_duplicates.near_duplicates(docs.join(unclear, "doc_id", "left_anti"))
    kept = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    )


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table.

    Items of fewer than ``LEAST_ITEM_WORDS`` words are not looked for: a
    question's one-word answer also stands in many clean documents. Rows with
    a null text or id stay; rows that repeat an id share its fate.
    """
    found = contamination.contained_items(docs, read(spark, sf_dir, "benchmark"), least_words=LEAST_ITEM_WORDS).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, repeated ones too, with a mark in place of every secret and ``n_chars`` to match. Null texts stay null."""
    hidden = docs.withColumn("text", secrets.hider()(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, with their number and a digest of the text that they decode to. A null text has no tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pair_codec.encode(docs, path, with_bytes=True)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("good_texts", good_texts),
    ("without_near_copies", without_near_copies),
    ("without_test_items", without_test_items),
    ("without_secrets", without_secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the whole ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
