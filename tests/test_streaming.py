"""Streaming jobs end equal to the batch results, also across a stop and restart."""

import pytest
from pyspark.sql import functions as F

from twinrows.plans import jobs
from twinrows.schemas import CARD_TXN
from twinrows.streaming import jobs as S

from tests.frames import _close


def _feed(df, folder, first, last, parts=4):
    """Write arrival files first..last, rows cut by loaded_at at approximate quantiles."""
    keyed = df.withColumn("_k", F.unix_micros(F.col("loaded_at").cast("timestamp")).cast("double"))
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.001)
    part = F.lit(1)
    for b in bounds:
        part = part + F.when(F.col("_k") > F.lit(b), 1).otherwise(0)
    tagged = keyed.withColumn("_p", part).drop("_k")
    for p in range(first, last + 1):
        tagged.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival-{p:03d}")


@pytest.fixture(scope="module")
def real(spark, odd):
    return jobs.real_table(spark, odd).select(*CARD_TXN.names)


def _same(a, b):
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(p, q, 1e-9) for p, q in zip(x, y)), (x, y)


def test_class_counts_survive_restart(spark, real, odd, tmp_path):
    src, ck, sink = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _feed(real, src, 1, 2)
    S.stream_class_counts(spark, f"{src}/*", ck, sink)
    _feed(real, src, 3, 4)
    out = S.stream_class_counts(spark, f"{src}/*", ck, sink)
    _same(out, jobs.class_distribution(spark, odd))


def test_hourly_profile_survives_restart(spark, real, tmp_path):
    src, ck, sink = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _feed(real, src, 1, 3)
    S.stream_hourly_profile(spark, f"{src}/*", ck, sink)
    _feed(real, src, 4, 4)
    out = S.stream_hourly_profile(spark, f"{src}/*", ck, sink)
    amount = F.nanvl("Amount", F.lit(None).cast("double"))
    batch = real.groupBy(F.floor(F.col("Time") / 3600).cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Class") == 1).alias("n_fraud"), F.count_if(F.col("Class").isNull()).alias("n_unlabelled"), F.sum(amount).alias("amount_sum")
    )
    _same(out, batch)
