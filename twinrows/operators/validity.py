"""Values that synthetic rows have and real rows cannot: out of range, or in an unknown category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.functions.columns import clean_missing, col, safe_ratio
from twinrows.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def _categories(rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
    return rows.select(*keep, F.inline(each)).where("value is not null")


def validity_report(
    real: DataFrame, synthetic: DataFrame, by: str = "run_id", numeric: Sequence[str] = tuple(NUMERIC_COLUMNS), categorical: Sequence[str] = tuple(CATEGORICAL_COLUMNS)
) -> DataFrame:
    """Validity and coverage of each column for each group of synthetic rows.

    A number is invalid below the real minimum or above the real maximum, a
    category if no real row has it. Coverage is the part of the real range, or
    of the real categories, that the group reaches. Where either side has no
    values, all but ``n_values`` is NULL.
    """
    real, synthetic = clean_missing(real), clean_missing(synthetic)
    ends = real.agg(*[F.struct(F.min(col(c)).alias("low"), F.max(col(c)).alias("high")).alias(f"_{i}") for i, c in enumerate(numeric)]).first()

    def struct(name: str, invalid=None, coverage=None):
        some = F.count(col(name)) > 0
        invalid, coverage = (F.when(some, F.lit(value)) for value in (invalid, coverage))
        return F.struct(F.lit(name).alias("column_name"), F.count(col(name)).alias("n_values"), invalid.cast("long").alias("n_invalid"), coverage.cast("double").alias("coverage"))

    def measured(name: str, low: float | None, high: float | None):
        if low is None:
            return struct(name)
        value = col(name)
        missed = F.greatest(F.min(value) - low, F.lit(0.0)) + F.greatest(high - F.max(value), F.lit(0.0))
        return struct(name, F.count_if((value < low) | (value > high)), F.greatest(1 - missed / (high - low), F.lit(0.0)) if high > low else None)

    columns = [measured(name, *ends[i]) for i, name in enumerate(numeric)] + [struct(name) for name in categorical]
    table = synthetic.groupBy(by).agg(F.array(*columns).alias("columns")).select(by, F.inline("columns"))

    known = _categories(real, categorical).distinct().withColumn("real", F.lit(True))
    used = _categories(synthetic, categorical, [by]).groupBy(by, "column_name", "value").agg(F.count("*").alias("n")).join(known, ["column_name", "value"], "left")
    found = used.groupBy(by, "column_name").agg(F.sum(F.when(F.col("real").isNull(), F.col("n")).otherwise(0)).alias("_invalid"), F.count("real").alias("_found"))
    found = found.join(known.groupBy("column_name").agg(F.count("*").alias("_known")), "column_name")
    invalid = F.coalesce("n_invalid", "_invalid")
    return table.join(found, [by, "column_name"], "left").select(
        by,
        "column_name",
        "n_values",
        invalid.alias("n_invalid"),
        (1 - safe_ratio(invalid, F.nullif("n_values", F.lit(0)))).alias("validity"),
        F.coalesce("coverage", F.col("_found") / F.col("_known")).alias("coverage"),
    )
