"""Work in value order is spread over bins and blocks without changing results."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from twinrows.operators.split import split_quotas, stratified_split
from twinrows.plans import jobs, layout


def test_value_bins_never_fall_as_values_rise(spark):
    values = [float("-inf"), -1e300, -2.5, -2.4, -5e-324, -0.0, 0.0, 5e-324, 0.001, 1.0, 1.0001, 2.0, 95_000.0, float("inf")]
    bins = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select("v", layout.value_bin(F.col("v")).alias("b")).orderBy("v").select("b").collect()]
    assert bins == sorted(bins) and len(set(bins)) > 8


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    ranks = [r["_rank"] for r in layout.numbered(rows, "v", F.floor(F.col("v") / 100)).orderBy("v").collect()]
    assert ranks == list(range(1, 5001))


def test_split_equals_one_ranking_by_hash(spark):
    # Repeated keys stay rows of their own.
    rows = spark.range(0, 3000).select((F.col("id") % 2900).alias("txn_id"), (F.col("id") % 2900 % 7 == 0).cast("int").alias("Class"))
    counts = {r[0]: r[1] for r in rows.groupBy("Class").count().collect()}
    quotas = split_quotas(counts)
    place = F.row_number().over(Window.partitionBy("Class").orderBy(F.xxhash64(F.lit(42), "txn_id"), "txn_id"))
    wanted = {c: sorted(r[0] for r in rows.withColumn("p", place).where(f"Class = {c} and p <= {q}").collect()) for c, q in quotas.items()}
    got = stratified_split(rows).where("split = 'test'").collect()
    assert {c: sorted(r["txn_id"] for r in got if r["Class"] == c) for c in quotas} == wanted
    assert stratified_split(rows).count() == 3000


def test_distances_read_each_side_twice_at_most(spark, sf0001):
    plan = jobs.ks_complement(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert 2 <= plan.count("FileScan parquet") <= 4
