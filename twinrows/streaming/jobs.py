"""Streaming profiles of the raw transaction feed and of synthetic runs.

Sources are folders of Parquet files read with a declared schema in arrival
order; progress and aggregation state live in a checkpoint folder, so a
stopped job restarts where it left off without counting a row twice.

* Class counts and the hourly profile are streaming aggregations whose state
  is bounded by the number of classes or event hours. No watermark is set:
  rows that arrive days late still count in their hour, and the state does
  not grow with lateness because ``Time`` spans a fixed two-day window.
* Run quality keeps the additive statistics behind the scores (value and
  category counts, joint contingency counts, Gram sums, row counts) as the
  state of one streaming aggregation and re-scores the runs from that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinrows.functions.columns import class_name, nan_to_null
from twinrows.operators import quality as Q
from twinrows.schemas import CARD_TXN, FRAUD_LABEL, LABEL, SYNTH_TXN


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(source_dir)


def _run(query_writer, name: str):
    query = query_writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_class_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Process all files available now; return class counts and shares so far."""
    stream = read_stream(spark, source_dir, CARD_TXN, files_per_trigger)
    counts = stream.groupBy(F.col(LABEL)).agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(_overwrite(sink_dir))
    _run(writer, "class_counts")
    return class_shares(spark.read.parquet(sink_dir))


def class_shares(counts: DataFrame) -> DataFrame:
    """Class rows from (Class, n) counts; the NULL-label count joins the denominator only."""
    total = F.sum("n").over(Window.partitionBy())
    out = counts.select(
        F.col(LABEL).cast("int").alias(LABEL),
        class_name(F.col(LABEL)).alias("class_name"),
        F.col("n").cast("long").alias("n"),
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
    )
    return out.filter(F.col(LABEL).isNotNull()).orderBy(LABEL)


def stream_hourly_profile(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Per event hour: rows, fraud rows, unlabelled rows and amount, late rows included."""
    stream = read_stream(spark, source_dir, CARD_TXN, files_per_trigger)
    amount = nan_to_null(F.col("Amount"))
    hourly = stream.groupBy(F.floor(F.col("Time") / 3600).cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == FRAUD_LABEL).alias("n_fraud"),
        F.count_if(F.col(LABEL).isNull()).alias("n_unlabelled"),
        F.sum(amount).alias("amount_sum"),
    )
    writer = hourly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(_overwrite(sink_dir))
    _run(writer, "hourly_profile")
    out = spark.read.parquet(sink_dir)
    return out.select("hour", F.col("n").cast("long"), F.col("n_fraud").cast("long"), F.col("n_unlabelled").cast("long"), "amount_sum").orderBy("hour")


# One row layout for every kind of streamed statistic, so that a single
# streaming aggregation keeps them all as state.
STAT_KEYS = ["kind", Q.G, "name", "keys", "value", "i", "j"]
STAT_SUMS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def _stat(df: DataFrame, kind: str, name=None, keys=None, value=None, i=None, j=None, sums: dict | None = None) -> DataFrame:
    sums = sums or {"n": F.lit(1.0)}
    return df.select(
        F.lit(kind).alias("kind"),
        F.col(Q.G),
        (name if name is not None else F.lit(None)).cast("string").alias("name"),
        (keys if keys is not None else F.lit(None)).cast("array<string>").alias("keys"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (i if i is not None else F.lit(None)).cast("int").alias("i"),
        (j if j is not None else F.lit(None)).cast("int").alias("j"),
        *[(sums.get(c, F.lit(None))).cast("double").alias(c) for c in STAT_SUMS],
    )


def statistic_rows(df: DataFrame, shift: list, ranges: dict, numeric=Q.NUMERIC_COLUMNS, categorical=Q.CATEGORICAL_COLUMNS) -> DataFrame:
    """Row-level contributions to every quality statistic of rows tagged with ``_g``.

    Summing them by (kind, _g, name, keys, value, i, j) gives the value
    counts, category counts, joint contingency counts, Gram sums and row
    counts that the quality scores are computed from.
    """
    members = Q.contingency_members(numeric, categorical, ranges)
    num = Q._numeric_long(df, numeric)
    cat = Q._categorical_long(df, categorical)
    joint = Q.joint_rows(df, numeric, categorical, members)
    gram = Q.gram_partials(df, numeric, shift)
    parts = [
        _stat(num, "num", name=F.col("column_name"), value=F.col("value")),
        _stat(cat, "cat", name=F.col("column_name"), keys=F.array(F.col("value"))),
        _stat(joint, "joint", name=F.col("num"), keys=F.array(F.col("bin"), *[F.col(f"k{t}") for t in range(len(categorical))])),
        _stat(df, "rows"),
        _stat(gram, "gram", i=F.col("i"), j=F.col("j"), sums={c: F.col(c) for c in STAT_SUMS}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def statistics_from_state(state: DataFrame, categorical=Q.CATEGORICAL_COLUMNS) -> dict:
    """Split aggregated statistic rows back into the tables the quality scores read."""
    def kind(k: str) -> DataFrame:
        return state.filter(F.col("kind") == k)

    return {
        "num": kind("num").select(Q.G, F.col("name").alias("column_name"), "value", "n"),
        "cat": kind("cat").select(Q.G, F.col("name").alias("column_name"), F.col("keys")[0].alias("value"), "n"),
        "joint": kind("joint").select(
            Q.G, F.col("name").alias("num"), F.col("keys")[0].alias("bin"), *[F.col("keys")[t + 1].alias(f"k{t}") for t in range(len(categorical))], "n"
        ),
        "gram": kind("gram").select(Q.G, "i", "j", *STAT_SUMS),
        "rows": kind("rows").select(Q.G, "n"),
    }


def stream_run_quality(spark: SparkSession, real: DataFrame, source_dir: str, checkpoint_dir: str, sink_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Quality score and grade per synthetic run over all rows received so far.

    Each micro-batch adds its rows' statistics (value and category counts,
    joint contingency counts, Gram sums, row counts) to the streaming state;
    the scores are then computed from that state and the real table's own
    statistics. State grows with distinct values, not with rows, and a
    restart resumes from the checkpointed state.
    """
    numeric = list(Q.NUMERIC_COLUMNS)
    shift, ranges = Q.real_moments(real, numeric)
    stream = read_stream(spark, source_dir, SYNTH_TXN, files_per_trigger).withColumn(Q.G, F.col("run_id").cast("long"))
    rows = statistic_rows(stream, shift, ranges)
    state = rows.groupBy(*STAT_KEYS).agg(*[F.sum(c).alias(c) for c in STAT_SUMS])
    scores_dir = f"{sink_dir.rstrip('/')}/scores"
    placeholder = spark.createDataFrame([], SYNTH_TXN)

    def score(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.persist()
        stats = statistics_from_state(snapshot)
        groups = sorted(r[0] for r in stats["rows"].select(Q.G).collect())
        p = Q.Pairing(
            real.withColumn(Q.G, F.lit(0).cast("long")),
            placeholder.withColumn(Q.G, F.col("run_id")),
            groups,
            "run_id",
            True,
            synth_stats=stats,
            known_moments={tuple(numeric): (shift, ranges)},
        )
        report = Q.quality_grade(p.finish(Q.quality_scores(p)))
        report.select("run_id", "n_synth", "shape_score", "trend_score", "overall_quality", "grade").write.mode("overwrite").parquet(scores_dir)
        snapshot.unpersist()

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(score)
    _run(writer, "run_quality")
    return spark.read.parquet(scores_dir).orderBy("run_id")
