"""Synthetic rows of tables with any columns: laws on order lines and on small mixed tables."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from twinrows.operators import quality as Q
from twinrows.operators.typed_tables import TableSynthesizer
from twinrows.plans import jobs

KEYS = ["l_orderkey", "l_partkey", "l_suppkey"]


def test_order_lines_keep_types_ranges_and_quality(spark, sf001):
    real = spark.read.parquet(f"{sf001}/lineitem.parquet").drop(*KEYS)
    made = jobs.synthesize_any_table(spark, sf001).cache()
    assert made.dtypes == [("synth_id", "bigint"), *real.dtypes]
    assert made.agg(F.count("*"), F.countDistinct("synth_id"), F.min("synth_id"), F.max("synth_id")).first()[:] == (5000, 5000, 0, 4999)
    strings = ["l_linenumber", "l_returnflag", "l_linestatus"]
    for name in real.columns:
        low, high, missing = real.agg(F.min(name), F.max(name), F.count_if(F.col(name).isNull())).first()
        found = made.agg(F.min(name), F.max(name), F.count_if(F.col(name).isNull())).first()
        assert low <= found[0] and found[1] <= high and (missing or not found[2]), name
        if name in strings:
            assert made.select(name).subtract(real.select(name)).isEmpty()
    assert made.where("l_shipdate <> date_trunc('day', l_shipdate) or round(l_extendedprice, 2) <> l_extendedprice").isEmpty()
    as_numbers = [t.withColumn("l_shipdate", F.datediff("l_shipdate", F.lit("1970-01-01"))) for t in (real, made)]
    numbers = [c for c in real.columns if c not in strings]
    assert Q.quality_report(*as_numbers, numbers, strings).first().overall_quality >= 0.85


@pytest.fixture(scope="module")
def mixed(spark):
    start = datetime(2020, 1, 31, 23, 59, 59, 5)
    rows = [
        (i, ("b'x", " a", None, "")[i % 4], i % 3 == 0, date(1969, 12, 1) + timedelta(days=i % 70), start + timedelta(microseconds=i * 7_000_003), i * 10**12, float("nan") if i % 9 == 0 else i / 4, None)
        for i in range(600)
    ]
    return spark.createDataFrame(rows, "id long, name string, flag boolean, day date, at timestamp_ntz, big long, part double, nothing string")


@pytest.mark.parametrize("label", [None, "name", "flag"])
def test_every_type_comes_back_after_saving(spark, mixed, label, tmp_path):
    fitted = TableSynthesizer(keys=["id"], label=label).fit(mixed)
    fitted.save(spark, str(tmp_path / "model"))
    rows = fitted.sample(spark, 400).orderBy("synth_id").collect()
    again = TableSynthesizer.load(spark, str(tmp_path / "model")).sample(spark, 400).repartition(3).orderBy("synth_id").collect()
    assert rows == again and rows[0].asDict().keys() == {"synth_id", *mixed.columns} - {"id"}
    assert {r.name for r in rows} == {"b'x", " a", ""} | ({None} if label != "name" else set())
    assert {r.flag for r in rows} == {True, False} and {r.nothing for r in rows} == {None}
    low, high = mixed.agg(*[F.struct(*[f(c).alias(c) for c in ("day", "at", "big", "part")]) for f in (F.min, lambda c: F.max(F.nanvl(c, F.lit(None)) if c == "part" else c))]).first()
    for name in ("day", "at", "big", "part"):
        values = [r[name] for r in rows if r[name] is not None]
        assert low[name] <= min(values) and max(values) <= high[name] and len(set(values)) > 30
        assert len(values) == 400 or name == "part"


def test_columns_that_cannot_be_modelled_are_named(spark, mixed):
    with pytest.raises(ValueError, match="pair"):
        TableSynthesizer().fit(mixed.withColumn("pair", F.array("id", "id")))
    only_names = TableSynthesizer().fit(mixed.select("name", "flag")).sample(spark, 50)
    assert only_names.dtypes == [("synth_id", "bigint"), ("name", "string"), ("flag", "boolean")] and only_names.count() == 50
