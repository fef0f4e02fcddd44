"""Test items that stand inside training documents.

An item is contained in a document if the document has most of the item's
five-word shingles, however long the rest of it is. Items are partitioned by
their number of shingles. Each keeps its smallest shingle hashes as a MinHash
sketch, just so many that a document with enough of the item's shingles must
have one of these; documents that share one are then compared exactly. An item
of fewer words is one shingle of all its words. In scripts without spaces each
character counts as a word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm.tables import read, stored

SHINGLE_WORDS = 5
BROADCAST_ROWS = 1_000_000
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _shingled(texts: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``texts(id, text)`` as ``(id, shingles)``: hashes of ``length`` neighbouring words, without case and punctuation; null for fewer words."""
    text = F.coalesce("text", F.lit(""))
    # Most texts have no character beyond U+0DFF, which is much faster to see than its script.
    spaced = F.when(text.rlike(r"[^\x{0}-\x{DFF}]"), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")

    def hashed(all_words):
        starts = F.sequence(F.lit(0), F.size(all_words) - length)
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(length)]))
        return F.when(F.size(all_words) >= length, each)

    # As a lambda's variable the words are split once, not again for every shingle.
    return texts.select("id", F.get(F.transform(F.array(words), hashed), 0).alias("shingles"))


def sketches(items: DataFrame, percent: int) -> DataFrame:
    """``(item_id, shingle)`` of each item's sketch, from ``items(item_id, shingles)`` with distinct shingles.

    A document with ``percent`` of n shingles lacks at most a share of
    ``100 - percent``. One more than that share of the largest item in a size
    partition (sizes from a power of two up to the next) makes a sketch that no
    such document can miss.
    """
    largest = F.pow(2, F.floor(F.log2(F.size("shingles"))) + 1) - 1
    length = F.floor(largest * (100 - percent) / 100) + 1
    return items.select("item_id", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), length.cast("int"))).alias("shingle"))


def _short_items(documents: DataFrame, items: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, item_id)`` of documents and the items of ``least_words`` or more, but fewer than a shingle's, that stand in them; both have ``id`` and ``text``."""
    spark = documents.sparkSession
    # A text with a single shingle of n words has just n words.
    found = spark.createDataFrame([], "doc_id long, item_id long")
    if least_words >= SHINGLE_WORDS:
        return found
    each = [_shingled(items, n).where(F.size("shingles") == 1).select(F.lit(n).alias("n"), F.col("id").alias("item_id"), F.col("shingles")[0].alias("shingle")) for n in range(least_words, SHINGLE_WORDS)]
    short = stored(reduce(DataFrame.union, each).distinct(), "short-items")
    for n, count in sorted(short.groupBy("n").count().collect()):
        wanted = short.where(F.col("n") == n)
        wanted = F.broadcast(wanted) if count <= BROADCAST_ROWS else wanted
        probes = _shingled(documents, n).select(F.col("id").alias("doc_id"), F.explode(F.array_distinct("shingles")).alias("shingle"))
        found = found.union(probes.join(wanted, "shingle").select("doc_id", "item_id"))
    return found


def contained_items(documents: DataFrame, items: DataFrame, percent: int = 80, least_words: int = 1) -> DataFrame:
    """Pairs of a document and an item that it contains to ``percent`` or more.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Result: ``doc_id``, ``item_id``,
    ``n_shared`` (distinct shingles of the item found in the document) and
    ``containment`` (their share of the item's). An item of fewer than five
    words is contained where all of them stand in order; items of fewer than
    ``least_words`` (5 at most) are not looked for. Texts that are null or
    without words match nothing, nor do rows without an id. Rows that
    repeat an id and a text count once; if texts differ under one id, a pair
    has the best of them.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).where("id is not null")
    items = items.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string")).where("id is not null")
    short = _short_items(documents, items, least_words).select("doc_id", "item_id", F.lit(1).alias("n_shared"), F.lit(1.0).alias("containment"))
    items = _shingled(items)
    items = stored(items.select(F.col("id").alias("item_id"), F.array_distinct("shingles").alias("shingles")).distinct(), "items").where("shingles is not null")
    sketch = stored(sketches(items, percent).distinct(), "item-sketches")
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    probes = _shingled(documents).select(F.col("id").alias("doc_id"), F.explode("shingles").alias("shingle"))
    pairs = stored(probes.join(sketch, "shingle").select("doc_id", "item_id").distinct(), "candidates")

    found = documents.join(pairs.select(F.col("doc_id").alias("id")).distinct(), "id", "left_semi")
    found = _shingled(found).withColumnRenamed("id", "doc_id").withColumnRenamed("shingles", "present")
    shared = F.size(F.array_intersect("shingles", "present"))
    both = found.join(pairs, "doc_id").join(items, "item_id").select("doc_id", "item_id", shared.alias("n_shared"), F.size("shingles").alias("n_item"))
    both = both.where(F.col("n_shared") * 100 >= F.col("n_item") * percent).withColumn("containment", F.col("n_shared") / F.col("n_item"))
    both = both.drop("n_item").union(short)
    best = F.max(F.struct("containment", "n_shared")).alias("best")
    return both.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", F.col("best.n_shared").cast("long").alias("n_shared"), "best.containment")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table inside texts of the whole ``documents`` table."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
