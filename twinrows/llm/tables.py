"""Reading input tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.session import scratch_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    This cuts the lineage: what follows is recomputed from the written table,
    not from the input, when an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcasting unless it has more than ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def in_training_part(doc_id: str = "doc_id"):
    """True for documents that models may learn labels from; the other quarter is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2
