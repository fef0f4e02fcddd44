"""Laws of sampled rows: counts, ranges, categories, NULLs, determinism and quality."""

import math

import pytest
from pyspark.sql import functions as F
from twinrows.plans import jobs
from twinrows.schemas import NUMERIC_COLUMNS


@pytest.fixture(scope="module")
def real(spark, sf001):
    return jobs.real_table(spark, sf001)


def _ranges(df):
    aggs = []
    for c in NUMERIC_COLUMNS:
        v = F.nanvl(F.col(c), F.lit(None).cast("double"))
        aggs += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}"), F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(f"nul_{c}")]
    return df.agg(*aggs).collect()[0]


def test_scenario_rows_satisfy_predicate(spark, sf001):
    rows = jobs.sample_scenario(spark, sf001, "Amount >= 100", 200, 1).cache()
    assert rows.count() == 200
    assert rows.filter("Amount < 100 or Class <> 1 or Amount is null").count() == 0
    assert sorted(r[0] for r in rows.select("synth_id").collect()) == list(range(200))
    with pytest.raises(ValueError):
        jobs.sample_scenario(spark, sf001, "Amount >= 1e12", 10, 1)


def test_rebalance_counts(spark, sf001, real):
    out = jobs.rebalance_training(spark, sf001, ratio=0.5)
    counts = {(r[0], r[1]): r[2] for r in out.groupBy("source", "Class").count().collect()}
    n = {r[0]: r[1] for r in real.filter("Class is not null").groupBy("Class").count().collect()}
    target = math.ceil(0.5 * max(n.values()))
    for c, k in n.items():
        assert counts.get(("real", c)) == k
        assert counts.get(("synthetic", c), 0) == max(0, target - k)


def test_requests_return_the_rows_they_ask_for(spark, sf001):
    rows = jobs.sample_request_rows(spark, sf001).cache()
    outcomes = {r["request_id"]: r["n_rows"] for r in jobs.run_sample_requests(spark, sf001).collect()}
    got = {r[0]: r[1] for r in rows.groupBy("request_id").count().collect()}
    assert got == {k: n for k, n in outcomes.items() if n}
    asked = spark.read.parquet(f"{sf001}/sample_requests.parquet").select("request_id", "class_label", "amount_min", "amount_max")
    met = "(class_label is null or Class = class_label) and (amount_min is null or Amount >= amount_min) and (amount_max is null or Amount <= amount_max)"
    assert rows.join(asked, "request_id").where(f"not coalesce({met}, false)").count() == 0


def test_any_predicate_that_a_real_row_meets_gives_all_rows(spark, sf001):
    real = jobs.real_table(spark, sf001)
    model = jobs.fitted_synthesizer(spark, sf001)
    rare = real.where("Class = 1 and V1 is not null and not isnan(V1)").orderBy("txn_id").first()
    predicates = [
        (f"V1 = {rare.V1!r}D", 1),
        (f"V1 = {rare.V1!r}D", None),
        ("V3 > 1 and entry_mode = 'chip' and Amount between 5 and 20", None),
        ("(V5 is null or V5 > 0) and Amount > 1", 0),
        ("entry_mode is null or Class is null", None),
        ("Class = 1 and V10 + V11 * Amount < 0", None),
        ("1 = 1", 0),
    ]
    for predicate, label in predicates:
        made = model.sample_where(real, predicate, 300, label).cache()
        ids = made.agg(F.count("*"), F.countDistinct("synth_id"), F.min("synth_id"), F.max("synth_id")).first()
        assert tuple(ids) == (300, 300, 0, 299) and made.where(predicate).count() == 300, predicate
        assert label is None or made.where(F.col("Class") == label).count() == 300
        again = model.sample_where(real.repartition(5), predicate, 300, label)
        assert made.exceptAll(again).isEmpty()
        made.unpersist()
    with pytest.raises(ValueError, match="no real row"):
        model.sample_where(real, "V1 = 1e9", 5)


def test_columns_beside_the_predicate_follow_it(spark, sf001):
    """V7 follows V3: rows with a high V3 must have a V7 as real ones with a high V3 have."""
    real = jobs.real_table(spark, sf001)
    made = jobs.fitted_synthesizer(spark, sf001).sample_where(real, "V3 > 1.5", 2000, 0)
    wanted = real.where("V3 > 1.5 and Class = 0 and not isnan(V3) and not isnan(V7)").agg(F.median("V7"), F.median("V3")).first()
    found = made.where("not isnan(V7)").agg(F.median("V7"), F.median("V3")).first()
    spread = real.where("not isnan(V7)").agg(F.stddev("V7")).first()[0]
    assert abs(found[0] - wanted[0]) < 0.2 * spread and abs(found[1] - wanted[1]) < 0.05
