"""Quality scores on random small tables (ties, NULL and NaN included) against direct Python computations."""

import math
import random

import pytest

from twinrows.operators import quality as Q


def _ks(a, b):
    a = [x for x in a if x is not None and not math.isnan(x)]
    b = [x for x in b if x is not None and not math.isnan(x)]
    if not a or not b:
        return None
    points = sorted(set(a) | set(b))
    return 1 - max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in points)


def _tv(a, b):
    a = [x for x in a if x is not None]
    b = [x for x in b if x is not None]
    if not a or not b:
        return None
    cats = set(a) | set(b)
    return 1 - 0.5 * sum(abs(a.count(c) / len(a) - b.count(c) / len(b)) for c in cats)


def _corr(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)]
    if len(pairs) < 2:
        return None
    mx = sum(p[0] for p in pairs) / len(pairs)
    my = sum(p[1] for p in pairs) / len(pairs)
    sxx = sum((p[0] - mx) ** 2 for p in pairs)
    syy = sum((p[1] - my) ** 2 for p in pairs)
    if sxx == 0 or syy == 0:
        return None
    return sum((p[0] - mx) * (p[1] - my) for p in pairs) / math.sqrt(sxx * syy)


def _table(rng, n, shift):
    rows = []
    for _ in range(n):
        a = rng.choice([None, float("nan"), 1.0, 2.0, 2.0, 3.5]) if rng.random() < 0.3 else round(rng.gauss(shift, 2), 1)
        b = None if rng.random() < 0.1 else round(rng.gauss(0, 1) + (a or 0) * 0.5, 2)
        c = rng.choice([None, "x", "y", "y ", "Z"])
        rows.append((a, b, c))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scores_match_direct_computation(spark, seed):
    rng = random.Random(seed)
    real_rows, synth_rows = _table(rng, 60, 0.0), _table(rng, 35, 0.7)
    schema = "a double, b double, c string"
    real, synth = spark.createDataFrame(real_rows, schema), spark.createDataFrame(synth_rows, schema)
    ks = {r["column_name"]: r["score"] for r in Q.ks_complement(real, synth, ["a", "b"]).collect()}
    for i, name in enumerate(["a", "b"]):
        want = _ks([r[i] for r in real_rows], [r[i] for r in synth_rows])
        assert (ks[name] is None and want is None) or math.isclose(ks[name], want, abs_tol=1e-12)
    tv = Q.tv_complement(real, synth, ["c"]).collect()[0]["score"]
    assert math.isclose(tv, _tv([r[2] for r in real_rows], [r[2] for r in synth_rows]), abs_tol=1e-12)
    corr = Q.correlation_similarity(real, synth, ["a", "b"]).collect()[0]
    want_r = _corr([r[0] for r in real_rows], [r[1] for r in real_rows])
    want_s = _corr([r[0] for r in synth_rows], [r[1] for r in synth_rows])
    assert math.isclose(corr["real_corr"], want_r, abs_tol=1e-9)
    assert math.isclose(corr["synth_corr"], want_s, abs_tol=1e-9)
    assert math.isclose(corr["score"], 1 - abs(want_r - want_s) / 2, abs_tol=1e-9)
