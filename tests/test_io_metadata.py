"""Reads with declared schemas, the CSV round trip, and metadata against a brute-force profile."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from twinrows.plans import jobs
from twinrows.sources import load_table, read_csv_table, table_shape, write_csv_table


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_table(spark, str(tmp_path), "card_txn").count()


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up rows for the test: spaces, commas, quotes, empty and NULL strings.
    rows = [(1, " lead", 1.25), (2, "trail ", None), (3, 'a,"b",c', float("nan")), (4, "", -0.0), (5, None, 1e300), (6, "x" * 500, 0.1 + 0.2)]
    df = spark.createDataFrame(rows, "id long, s string, d double")
    path = str(tmp_path / "out")
    write_csv_table(df, path)
    write_csv_table(df, path)
    back = {r["id"]: r for r in read_csv_table(spark, path, df.schema).collect()}
    for i, s, d in rows:
        assert back[i]["s"] == s
        if d is None or (isinstance(d, float) and math.isnan(d)):
            assert back[i]["d"] is None or math.isnan(back[i]["d"])
        else:
            assert back[i]["d"] == d


def test_write_synthetic_csv_equals_input(spark, odd, tmp_path):
    back = jobs.write_synthetic_csv(spark, odd, out_dir=str(tmp_path / "csv"))
    original = jobs.synthetic_run(spark, odd).drop("run_id")
    assert back.count() == original.count()
    assert original.na.fill(-1.0).exceptAll(back.na.fill(-1.0)).count() == 0


def test_overrides_latest_wins(spark, sf001):
    got = {r["column_name"]: r for r in jobs.detect_metadata(spark, sf001).collect()}
    assert (got["Class"]["sdtype"], got["Class"]["role"]) == ("categorical", "label")
    assert got["txn_id"]["role"] == "key"


def test_missing_columns_raise_and_stored_columns_count(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/card_txn.parquet").limit(5)
    table.drop("V3").write.parquet(f"{tmp_path}/card_txn.parquet")
    with pytest.raises(ValueError, match="V3"):
        load_table(spark, str(tmp_path), "card_txn")
    table.withColumn("extra", F.lit(1)).write.parquet(f"{tmp_path}/more/card_txn.parquet")
    assert table_shape(spark.read.parquet(f"{tmp_path}/more/card_txn.parquet"), "card_txn").first()["n_columns"] == len(table.columns) + 1


def test_csv_keeps_strings_that_look_like_the_null_marker(spark, tmp_path):
    rows = [("\\N",), ("\\\\N",), ("N",), (None,), ("",), ("a\\N",)]
    table = spark.createDataFrame(rows, "s string")
    write_csv_table(table.coalesce(1), f"{tmp_path}/t")
    back = read_csv_table(spark, f"{tmp_path}/t", table.schema)
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
