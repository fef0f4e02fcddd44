"""Table scans and sinks with declared schemas.

Reads never infer types: the declared schema is the contract, so a file whose
columns drift fails loudly instead of silently changing types. A missing
path is an error, never an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema; raises if the path or a declared column does not exist."""
    if schema is None:
        return spark.read.parquet(path)
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named card-transaction tables by its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name, its stored row count and its column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


# CSV options that round-trip every value: strings keep leading and trailing
# spaces, empty strings stay distinct from NULL, and quotes are escaped.
_CSV_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# NULL is written as \N (the usual dump marker) so that an empty string, written
# quoted as "", reads back as an empty string rather than as NULL.
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""', "quoteAll": "false"}
_CSV_READ = {**_CSV_COMMON, "emptyValue": "", "multiLine": "true"}


def _replaced_in_strings(df: DataFrame, pattern: str, by: str) -> DataFrame:
    return df.select(*[F.regexp_replace(f"`{f.name}`", pattern, by).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`") for f in df.schema])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column), replacing any old content.

    A string that reads like the NULL marker gets one backslash more.
    """
    writer = _replaced_in_strings(df, r"^(\\+)N$", r"\\$1N").write.mode("overwrite")
    for key, value in _CSV_WRITE.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files, such as those of :func:`write_csv_table`, with declared types.

    Columns are found by their names in the header, in any order; others are
    left out. A missing file or column, or a field that does not fit its type, is
    an error.
    """
    reader = spark.read.options(**_CSV_READ)
    header = reader.csv(path).columns
    if missing := set(schema.names) - set(header):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    stored = T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header])
    rows = spark.read.options(**_CSV_READ, mode="FAILFAST", enforceSchema="false").schema(stored).csv(path)
    return _replaced_in_strings(rows.select(*[F.col(f"`{name}`") for name in schema.names]), r"^\\(\\+)N$", "$1N")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing any old content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
