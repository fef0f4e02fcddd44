"""Nearest vectors by cosine, searched in vantage-point trees.

The vectors are dealt into shards of bounded size. Each shard is a tree: a node
splits its vectors by their distance to one of them, the vantage point. A query
first follows the side it falls on, and takes the other side only if that can
hold something nearer than what it has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinrows.llm.tables import read, stored

SHARD_ROWS, QUERY_ROWS = 8192, 8192
LEAF = 256
REACH = 0.6
# Vectors whose components agree to so many digits, as shares of the largest, have the same direction.
DIRECTION_DIGITS = 12


class VantagePointTree:
    """Unit vectors in a tree; searched for many queries at once."""

    def __init__(self, vectors: np.ndarray, seed: int = 17):
        self.vectors = vectors
        self.random = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self.vectors[self.random.choice(rows)]
        away = _distance(self.vectors[rows] @ point)
        border = float(np.median(away))
        inside = away <= border
        # Equal distances can leave one side empty; such rows stay one leaf.
        return rows if inside.all() else (point, border, self._build(rows[inside]), self._build(rows[~inside]))

    def search(self, queries: np.ndarray, k: int, reach: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest vectors found for each query; row -1 where there are fewer.

        The other side of a node is searched if its border is nearer than
        ``reach`` times the distance of the k-th best so far: 1 is exact, less
        is faster and may miss some.
        """
        best = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
        self._visit(self.root, queries, np.arange(len(queries)), best, reach)
        return best

    def _visit(self, node, queries: np.ndarray, some: np.ndarray, best: tuple[np.ndarray, np.ndarray], reach: float) -> None:
        if not len(some):
            return
        rows, cosines = best
        if isinstance(node, np.ndarray):
            for low in range(0, len(node), 4096):
                part = node[low : low + 4096]
                values = np.hstack([cosines[some], queries[some] @ self.vectors[part].T])
                names = np.hstack([rows[some], np.broadcast_to(part, (len(some), len(part)))])
                top = np.argpartition(-values, rows.shape[1] - 1, axis=1)[:, : rows.shape[1]]
                rows[some], cosines[some] = np.take_along_axis(names, top, 1), np.take_along_axis(values, top, 1)
            return
        point, border, inner, outer = node
        gap = _distance(queries[some] @ point) - border
        inside = gap <= 0
        self._visit(inner, queries, some[inside], best, reach)
        self._visit(outer, queries, some[~inside], best, reach)
        across = np.abs(gap) <= reach * _distance(cosines[some].min(1))
        self._visit(outer, queries, some[inside & across], best, reach)
        self._visit(inner, queries, some[~inside & across], best, reach)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, reach: float = REACH) -> DataFrame:
    """The ``k`` nearest rows of ``vectors(vec_id, embedding)`` for each row of ``queries(vec_id, embedding)``.

    Result: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller ``vec_id``. A query never finds
    its own id. Rows whose id or vector is null, or whose vector is zero or has
    null or non-finite components, take no part; all others must have the same
    length. Rows that repeat an id and a vector count once. With fewer than
    ``k`` candidates all are returned; an empty table gives an empty result.

    Vectors of one direction, whatever their length, are searched as one and
    have one score. Of their ids the ``k + 1`` smallest are kept: no query can
    return another one.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    size = vectors.count()
    shards, blocks = max(1, math.ceil(size / SHARD_ROWS)), max(1, math.ceil(queries.count() / QUERY_ROWS))
    longest = F.array_max(F.transform("embedding", F.abs))
    directed = vectors.withColumn("longest", longest).withColumn("direction", F.transform("embedding", lambda x: F.round(x / F.col("longest"), DIRECTION_DIGITS)))
    copies = Window.partitionBy("direction").orderBy("vec_id")
    distinct = directed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = distinct.groupBy("direction").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.collect_list("vec_id").alias("ids")).drop("direction")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    trees = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).withColumn("block", each(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", each(shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "ids": [], "score": []}
        if len(shard) and len(block):
            points, questions = _matrix(shard["embedding"]), _matrix(block["embedding"])
            sizes, lengths = np.linalg.norm(points, axis=1), np.linalg.norm(questions, axis=1)
            # One more than asked for, as the query itself may be among them.
            rows, _ = VantagePointTree(points / sizes[:, None]).search(questions / lengths[:, None], k + 1, reach)
            query, place = np.nonzero(rows >= 0)
            rows = rows[query, place]
            scores = np.einsum("ij,ij->i", questions[query], points[rows]) / (lengths[query] * sizes[rows])
            found = {"query_id": block["vec_id"].take(query), "ids": shard["ids"].take(rows), "score": scores}
        return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    found = trees.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, ids array<long>, score double")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null and embedding is not null")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(~bad & F.exists("embedding", lambda x: x != 0)).distinct()


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth of the ``embeddings`` table, among all its rows."""
    vectors = stored(_usable(read(spark, data_dir, "embeddings")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
