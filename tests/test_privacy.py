"""Copies and nearest distances against brute force over small tables."""

import math
import random

import numpy as np
import pytest

from twinrows.operators import privacy

SCHEMA = "run_id long, synth_id long, x double, y double, same double, kind string, label int"
NUMBERS, NAMES = ["x", "y", "same"], ["kind", "label"]


def rows(rng, run, count, spread):
    value = lambda: rng.choice([None, float("nan"), *[rng.gauss(0, spread) for _ in range(20)]])
    return [(run, i, value(), value(), rng.choice([7.0, 7.0, None]), rng.choice(["a", "b", " a", None]), rng.choice([0, 1, None])) for i in range(count)]


def clean(value):
    return None if value is None or value != value else value


def brute_force(real, made, quantiles=(0.05, 0.5)):
    columns = list(zip(*[[clean(v) for v in r[2:]] for r in real]))
    spans = [(max(v for v in c if v is not None) - min(v for v in c if v is not None)) for c in columns[:3]]

    def apart(k, a, b):
        if a is None or b is None:
            return float(a is not b)
        if k >= 3 or not spans[k]:
            return float(a != b)
        return min(abs(a - b) / spans[k], 1)

    near = sorted(min(sum(apart(k, clean(a), clean(b)) for k, (a, b) in enumerate(zip(m[2:], r[2:]))) / 5 for r in real) for m in made)
    return [len(made), sum(d == 0 for d in near), *(near[math.ceil(q * len(near)) - 1] for q in quantiles)]


@pytest.mark.parametrize("first_draw", [2000, 60])
def test_audit_equals_brute_force(spark, monkeypatch, first_draw):
    monkeypatch.setattr(privacy, "FIRST_DRAW", first_draw)
    rng = random.Random(2)
    real = rows(rng, 0, 150, 1)
    real += real[:40]
    runs = {1: rows(rng, 1, 300, 1), 2: [(2, i, *rng.choice(real)[2:]) for i in range(50)], 3: rows(rng, 3, 120, 3)}
    runs[3][:20] = [(3, i, *real[i][2:]) for i in range(20)]
    table = spark.createDataFrame([r for made in runs.values() for r in made], SCHEMA)
    found = {r[0]: list(r)[1:] for r in privacy.privacy_audit(spark.createDataFrame(real, SCHEMA), table, NUMBERS, NAMES).collect()}
    for run, made in runs.items():
        wanted = brute_force(real, made)
        assert found[run][:2] == wanted[:2]
        assert found[run][2:] == pytest.approx(wanted[2:], rel=0.05)
    nothing = privacy.privacy_audit(table.limit(0), table, NUMBERS, NAMES).collect()
    assert [tuple(r)[2:] for r in nothing] == [(0, None, None)] * 3


def test_few_rows_are_compared_in_full_and_none_that_is_nearer_is_missed():
    rng = np.random.default_rng(3)
    made, real = rng.normal(0.5, 0.02, (50, 30)), rng.normal(0.5, 0.02, (4000, 30))
    real[:5, 3] = privacy.MISSING
    sums = np.minimum(np.abs(made[:, None] - real[None]), 1).sum(2)
    room = np.sort(sums, 1)[:, 20]
    compared = privacy._maybe_nearer(made[:, : privacy.LEADING], real[:, : privacy.LEADING], room)
    assert compared[sums < room[:, None]].all()
    assert compared.mean() < 0.1
    best = np.full(len(made), np.inf)
    privacy._improve(best, np.c_[made, np.zeros(50)], np.c_[real, np.zeros(4000)], 30)
    assert best == pytest.approx(sums.min(1))
