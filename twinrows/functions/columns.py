"""Column expressions: missing-value cleaning, class names, grades and pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.schemas import FRAUD_LABEL, FRAUD_NAME, LEGIT_NAME


def col(name: str) -> Column:
    """A column by exact name, safe for names holding spaces or dots."""
    return F.col(f"`{name}`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it is dropped like any other missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns (all of them by default)."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        c = col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)) and (wanted is None or field.name in wanted):
            exprs.append(nan_to_null(c).cast(field.dataType).alias(field.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def class_name(label: Column) -> Column:
    """'Fraud' for the fraud label, 'Legitimate' for any other value, NULL for NULL."""
    return F.when(label.isNull(), F.lit(None).cast("string")).when(label == FRAUD_LABEL, F.lit(FRAUD_NAME)).otherwise(
        F.lit(LEGIT_NAME)
    )


def grade(score: Column, thresholds: Sequence[float]) -> Column:
    """First-match grade on an unrounded score; NULL grades as the lowest tier."""
    names = ["EXCELLENT", "GOOD", "ACCEPTABLE"]
    expr = None
    for name, limit in zip(names, thresholds):
        cond = score >= F.lit(float(limit))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("NEEDS IMPROVEMENT"))


# Grade thresholds for the overall quality score and for F1 retention in percent.
QUALITY_THRESHOLDS = (0.9, 0.8, 0.7)
RETENTION_THRESHOLDS = (90.0, 80.0, 70.0)
# Joint verdict thresholds: (quality, retention) pairs for EXCELLENT, GOOD, ACCEPTABLE.
VERDICT_THRESHOLDS = ((0.85, 85.0), (0.75, 75.0), (0.65, 65.0))


def joint_verdict(quality: Column, retention: Column) -> Column:
    """Verdict from quality and retention together; either NULL gives the lowest tier."""
    names = ["EXCELLENT", "GOOD", "ACCEPTABLE"]
    expr = None
    for name, (q, r) in zip(names, VERDICT_THRESHOLDS):
        cond = (quality >= F.lit(q)) & (retention >= F.lit(r))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("NEEDS IMPROVEMENT"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def unordered_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Each unordered pair once, first member earlier in ``columns``."""
    cols = list(columns)
    return [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python scalar (strings safely quoted)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L" if abs(value) > 2**31 - 1 else str(value)
    if isinstance(value, float):
        return repr(value) + "D" if value == value and value not in (float("inf"), float("-inf")) else f"double('{value}')"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_array(values: Sequence) -> Column:
    """An array column of literals, built by one SQL expression (cheap for long lists)."""
    if not values:
        return F.array()
    return F.expr("array(" + ", ".join(sql_literal(v) for v in values) + ")")


def literal_map(mapping: dict) -> Column:
    """A map column of literals built by one SQL expression."""
    return F.expr("map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items()) + ")")


def literal_table(spark: SparkSession, names: Sequence[str], rows: Sequence[tuple], types: dict | None = None) -> DataFrame:
    """A small table of literal rows, parsed in the JVM from one SQL expression."""
    types = types or {}

    def field(n: str, v) -> str:
        lit = sql_literal(v)
        return (f"CAST({lit} AS {types[n]})" if n in types else lit) + f" AS `{n}`"

    if not rows:
        schema = ", ".join(f"`{n}` {types.get(n, 'string')}" for n in names)
        return spark.createDataFrame([], schema)
    body = ", ".join("struct(" + ", ".join(field(n, v) for n, v in zip(names, r)) + ")" for r in rows)
    return spark.range(1).selectExpr(f"inline(array({body}))")
