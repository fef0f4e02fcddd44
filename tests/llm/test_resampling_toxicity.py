"""Importance resampling against a plain Python version, and toxicity on held-out texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from twinrows.llm import resampling, toxicity


def features(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for i in range(len(words)) for n in (1, 2, 3) if i + n <= len(words)], len(words)


def expected_draw(texts, target, percent):
    found = [features(t) for t in texts]
    source, goal = Counter(b for f, _ in found for b in f), Counter(b for t in target for b in features(t)[0])
    s_all, t_all = sum(source.values()) + 10000, sum(goal.values()) + 10000
    rows = []
    for i, (buckets, words) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((goal[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20])
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(order[: percent * len(order) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


def test_draw_equals_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " -- ", "One", "One two", "É É é\x00ß 日本 x_y", "a " * 30, "a " * 30, "w " * 20000]
    texts += [" ".join(rng.choice(("Alpha", "beta,", "g4mma", "ÜBER", "x-y", "δ")) + rng.choice(("", ".", "1")) for _ in range(rng.randint(15, 60))) for _ in range(150)]
    target = [None, "alpha beta gamma", "über x y alpha."]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, weight int")
    drawn = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert sorted(map(tuple, drawn.collect())) == expected_draw(texts, target, 20)
    assert resampling.resample(table.limit(0), table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up words; an insult is one of a few stems with any ending."""
    rng = random.Random(8)
    syllables = ["ta", "ri", "mo", "len", "su", "vok", "pi", "dar"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.choice((5, 40, 300)))]
        if i % 3 == 0:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(("grumpf", "zwackel", "blorx")) + rng.choice(("", "en", "!", word()))
        rows.append((i, " ".join(words), rng.choice(("aa", "bb", None)), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, rated):
    model = toxicity.fit(rated, rated.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    score = toxicity.scorer(spark, model)
    held = rated.where("doc_id % 5 = 0").select("toxic", score(rated.text).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) / len(held) >= 0.95
    # A long text is read to its end; odd ones have a score as well.
    clean = rated.where("toxic = 0").orderBy("doc_id").first().text
    odd = [None, "", "\x00 -- ", "日本", (clean + " ") * 3000, (clean + " ") * 3000 + "zwackelen blorx"]
    found = [r.score for r in spark.createDataFrame(list(enumerate(odd)), "i int, text string").select("i", score(F.col("text")).alias("score")).orderBy("i").collect()]
    assert found[0] == found[1] and all(0 <= s <= 1 for s in found) and found[4] < 0.5 <= found[5]


def test_several_learners_share_every_labelled_text(spark, rated, monkeypatch):
    many = rated.crossJoin(spark.range(10)).select((F.col("doc_id") * 10 + F.col("id")).alias("doc_id"), "text", "lang", "toxic")
    training, seen, train = many.where("doc_id % 50 >= 10").select("doc_id", "toxic"), [], toxicity._train

    def watched(shares, learners, *rest):
        seen.append((learners, shares.map(lambda share: len(share.labels)).sum()))
        return train(shares, learners, *rest)

    monkeypatch.setattr(toxicity, "_train", watched)
    monkeypatch.setattr(toxicity, "SHARE_TEXTS", 4000)
    score = toxicity.scorer(spark, toxicity.fit(many, training))
    assert seen == [(2, 7200)]
    held = rated.where("doc_id % 5 = 0").select("toxic", score(rated.text).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) / len(held) >= 0.95


def test_learners_keep_their_texts_in_small_pieces(spark, rated, monkeypatch):
    labels, seen, train = rated.select("doc_id", "toxic"), [], toxicity._train

    def watched(shares, *rest):
        seen.extend(shares.map(lambda piece: (len(piece.labels), len(piece.ids))).collect())
        seen.append([(len(share.labels), len(share.ids), int(share.first[-1])) for share in shares.mapPartitions(toxicity._whole).collect()])
        return train(shares, *rest)

    monkeypatch.setattr(toxicity, "_train", watched)
    toxicity.fit(rated, labels)
    *pieces, whole = seen
    words = rated.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert whole == [(900, words, words)] == [(*map(sum, zip(*pieces)), words)]
    assert len(pieces) > 1 and max(n for _, n in pieces) < 40_000


def test_one_label_only_gives_no_model(spark, rated):
    assert toxicity.fit(rated, rated.where("toxic = 0").select("doc_id", "toxic")) is None
    assert rated.select(toxicity.scorer(spark, None)(rated.text)).first()[0] == 0.0


def test_few_texts_are_all_trained_on(spark):
    rows = [(i, None if i == 4 else "grumpf blorx" if i % 2 else "good day", None, i % 2) for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    score = toxicity.scorer(spark, toxicity.fit(table, table.select("doc_id", "toxic")))
    assert all((r.score >= 0.5) == bool(r.toxic) for r in table.select("toxic", score(table.text).alias("score")).collect())
