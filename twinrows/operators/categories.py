"""Category frequencies with cumulative intervals, the basis for sampling and conditioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.columns import col
from twinrows.schemas import CATEGORICAL_COLUMNS


def fit_categories(df: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS), by: Sequence[str] = ()) -> DataFrame:
    """Per column (and ``by`` group): each value with its count, share and cumulative interval.

    Values are strings (NULL is a value of its own), ordered by count
    descending, then value ascending with NULL last. Intervals come from
    integer running counts, so the last interval ends at exactly 1.
    """
    keys = list(by)
    wide = df.select(*[col(k) for k in keys], *[col(c).cast("string").alias(c) for c in columns])
    long = wide.unpivot(keys or None, list(columns), "column_name", "value") if keys else wide.unpivot([], list(columns), "column_name", "value")
    counts = long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy(*keys, "column_name")
    order = part.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(part)
    upto = F.sum("n").over(order)
    pos = {c: i for i, c in enumerate(columns)}
    position = F.element_at(F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))]), F.col("column_name"))
    out = counts.select(
        *keys,
        "column_name",
        "value",
        F.col("n").cast("long").alias("n"),
        (F.col("n") / total).alias("freq"),
        ((upto - F.col("n")) / total).alias("cum_lo"),
        (upto / total).alias("cum_hi"),
        position.alias("_pos"),
    )
    return out.orderBy(*keys, "_pos", "cum_lo").drop("_pos")


def encode_categories(df: DataFrame, fitted: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """Add ``<column>_index`` (position in the fitted order) and ``<column>_u`` (interval midpoint) per column.

    ``fitted`` is the output of :func:`fit_categories` for the same columns;
    NULL values map to the NULL category and values never fitted get NULLs.
    Each join is with one column's category table (distinct values only),
    which AQE broadcasts when it is small.
    """
    out = df
    order = Window.partitionBy("column_name").orderBy("cum_lo")
    ranked = fitted.select("column_name", "value", "cum_lo", "cum_hi", (F.row_number().over(order) - 1).alias("_index"))
    for c in columns:
        table = ranked.filter(F.col("column_name") == c).select(
            F.col("value").alias("_v"), F.col("_index").cast("int").alias(f"{c}_index"), ((F.col("cum_lo") + F.col("cum_hi")) / 2).alias(f"{c}_u")
        )
        out = out.join(table, col(c).cast("string").eqNullSafe(F.col("_v")), "left").drop("_v")
    return out
