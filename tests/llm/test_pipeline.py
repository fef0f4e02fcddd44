"""Each stage of the corpus pipeline on small tables that the tests build."""

import hashlib

import pytest

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in rows], COLUMNS)


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables that label digits as poor text and hold two test items."""
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, words(0, 12)), (2, "Paris"), (3, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_poor_texts_go(spark, folder):
    texts = [(i, f"a calm sentence about river number {i} and its old town" if i % 2 else f"{i}%% $$ {i * 7919} ## 000 {i}") for i in range(100)]
    kept = stages.good_texts(spark, documents(spark, [*texts, (200, None), (201, ""), (1, texts[1][1])]), folder)
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i in range(100) if i % 2] + [1])
    assert kept.columns == documents(spark, texts).columns


def test_one_of_each_group_of_copies_stays(spark, folder):
    rows = [(5, words(0, 60)), (3, words(0, 60)), (4, words(1, 60)), (8, words(100, 9)), (8, words(100, 9)), (9, words(200, 9)), (9, words(0, 60)), (7, None), (None, words(0, 60)), (None, None)]
    kept = stages.without_near_copies(spark, documents(spark, rows), folder)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([rows[i] for i in (1, 3, 5, 6, 7, 8, 9)], key=str)
    assert stages.without_near_copies(spark, documents(spark, rows).limit(0), folder).count() == 0


def test_texts_with_test_items_go(spark, folder):
    rows = [(1, "x " * 500 + words(0, 12).upper()), (2, "They met in Paris."), (3, None), (4, words(0, 4)), (None, words(0, 12))]
    assert {r.doc_id for r in stages.without_test_items(spark, documents(spark, rows), folder).collect()} == {2, 3, 4, None}


def test_secrets_are_hidden_in_every_row(spark, folder):
    # Made-up credential.
    rows = [(1, "token = 0123456789abcdef01 end"), (1, "token = 0123456789abcdef01 end"), (2, None), (3, "plain")]
    found = [(r.doc_id, r.text, r.n_chars) for r in stages.without_secrets(spark, documents(spark, rows), folder).collect()]
    assert sorted(found) == [(1, "[secret] end", 12), (1, "[secret] end", 12), (2, None, None), (3, "plain", 5)]


def test_token_ids_stand_for_the_whole_text(spark, folder):
    texts = [None, "", "Ünïcode \n\n and  spaces", "long " * 5000]
    for row in stages.token_ids(spark, documents(spark, list(enumerate(texts))), folder).collect():
        text = (texts[row.doc_id] or "").encode()
        assert row.n_tokens == len(row.ids) and row.text_sha256 == hashlib.sha256(text).hexdigest()
