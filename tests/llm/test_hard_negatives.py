import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgraph.llm import hard_negatives as H


def model(rows):
    """The same rules over all pairs."""
    rows = sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[0])
    width = max(len(v) for *_, v in rows)
    vectors = {i: np.array([*v, *[0.0] * (width - len(v))]) for i, _, v in rows}
    out = []
    for a, label, _ in rows:
        if a % 10:
            continue
        order = sorted((-float(vectors[a] @ vectors[i]), i, other) for i, other, _ in rows if i != a)
        for p, i, _ in [x for x in order if x[2] == label][:5]:
            fits = [x for x in order if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out += [(a, i, k, j, -p, -s) for k, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 20)) * 8
    made = [(i, int(rng.integers(3)), [float(x) for x in np.floor(centres[i % 4] + rng.normal(size=20) * 6)]) for i in range(300)]
    hot = [(1000 + i, i % 2, made[10][2]) for i in range(200)]
    odd = [(2000, None, made[0][2]), (2010, 1, None), (2020, 1, [float("nan")]), (2030, 1, [float("inf"), 1.0]), (2040, 1, [None, 1.0]), (2050, 2, []), (2060, 0, [0.0] * 20), (2070, 0, [5.0, -3.0]), (None, 1, [1.0]), (2080, 7, [9.0] * 20)]
    return made + hot + odd


def test_equals_all_pairs_in_one_and_in_many_blocks(spark, rows, monkeypatch):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id bigint, label int, vector array<double>, anchor_id string")
    expected = model(rows)
    assert len(expected) > 100
    for sizes in ((8192, 2048), (64, 16)):
        monkeypatch.setattr(H, "ROWS", sizes[0])
        monkeypatch.setattr(H, "ANCHORS", sizes[1])
        assert sorted(tuple(r) for r in H.hard_negatives(frame, F.col("id") % 10 == 0).collect()) == expected


def test_repeated_rows_and_no_rows(spark, rows):
    frame = spark.createDataFrame(rows[:60], "id bigint, label int, vector array<double>")
    once, twice = (sorted(map(tuple, H.hard_negatives(f, F.col("id") % 10 == 0).collect())) for f in (frame, frame.union(frame)))
    assert once == twice == model(rows[:60])
    assert H.hard_negatives(frame.limit(0), F.col("id") % 10 == 0).count() == 0
    assert H.hard_negatives(frame, F.lit(False)).count() == 0


def test_threshold_join_finds_every_pair():
    rng = np.random.default_rng(4)
    a, r = rng.normal(size=(7, 21)), rng.normal(size=(90, 21)) * rng.uniform(0, 3, size=(90, 1))
    for level in (-5.0, 0.0, 2.0, 9.0, 100.0):
        limits = level * np.arange(1, 8) / 4
        x, y, s = H.pairs_above(a, r, limits)
        expected = {(i, j) for i in range(7) for j in range(90) if a[i] @ r[j] >= limits[i]}
        assert set(zip(x.tolist(), y.tolist())) == expected and np.allclose(s, (a @ r.T)[x, y])
