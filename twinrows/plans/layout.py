"""Plan shapes Catalyst does not find on its own.

* ``broadcast_bounded`` broadcasts a table only when a size bound computed
  from parameters (not from the data) is below a limit; beyond it the table is
  left to AQE, which can still pick a broadcast from runtime sizes.
* ``value_bin`` cuts numbers into ordered bins without looking at the data, so
  work in value order can be spread over tasks.
* ``numbered`` numbers rows in order without sorting them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tables at most this many rows are broadcast when their size bound is known.
BROADCAST_ROW_LIMIT = 2_000_000
# Value bins between a number and its double.
BINS_PER_OCTAVE = 8192


def broadcast_bounded(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only if ``row_bound`` (a proven upper bound) is within ``limit``."""
    return F.broadcast(df) if row_bound <= limit else df


def value_bin(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises, with ``BINS_PER_OCTAVE`` steps between a number and its double."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1024.0)) * BINS_PER_OCTAVE) + 1100 * BINS_PER_OCTAVE
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value).cast("long") * size)


def numbered(df: DataFrame, order_col: str, block: Column, weight: Column | None = None) -> DataFrame:
    """Add ``_rank``, the row's place (from 1) in the order of ``order_col``; with a ``weight``, the sum of weights up to the row.

    ``block`` must never fall as ``order_col`` rises. Rows are sorted within
    their block only; the rows of the blocks before are added as a sum.
    """
    weight = F.lit(1) if weight is None else weight
    blocks = df.withColumn("_block", block).withColumn("_weight", weight.cast("long"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.groupBy("_block").agg(F.sum("_weight").alias("_n")).select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return blocks.join(offsets, "_block").withColumn("_rank", F.sum("_weight").over(so_far) + F.col("_before")).drop("_block", "_weight", "_before")
