"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyload.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def plain_search(rows, every=5, positives=5, negatives=5):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if len(w) == len(v))
        liked = [(-s, j) for s, j, other in scored if other == label and j != i][:positives]
        for p, j in liked:
            near = [(-s, k) for s, k, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:negatives]
            out |= {(i, j, rank, k, p, s) for rank, (s, k) in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.standard_normal((6, 8))
    rows = [
        (i, int(random.integers(0, 3)), (centres[i % 6] + random.standard_normal(8) * 0.5).tolist(), "x") for i in range(700)
    ]
    rows += [(1000 + i, i % 2, rows[0][2], None) for i in range(40)]  # one vector many times
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [nan] * 8, [inf] * 8, [1.0, 2.0], [3.0, 1.0], [1e4] * 8, [-1.0] * 8]
    return rows + [(2000 + 5 * i, 1, v, None) for i, v in enumerate(odd)] + [(3000, None, [1.0] * 8, None)]


@pytest.mark.parametrize("bundle, block", [(4096, 4096), (30, 100)])
def test_equals_a_search_over_all_pairs(spark, rows, monkeypatch, bundle, block):
    monkeypatch.setattr(hn, "BUNDLE", bundle)
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "CLUSTER", 8)
    monkeypatch.setattr(hn, "STEP", 16)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 1000
    assert set(got) == plain_search(rows)


def test_walk_stops_before_the_end_of_the_list(monkeypatch):
    random = np.random.default_rng(1)
    members = np.floor(256 * (np.array([1.0, 0, 0]) + random.standard_normal((4, 3)) * 0.01)).astype(np.int64)
    candidates = np.floor(256 * random.standard_normal((20_000, 3))).astype(np.int64)
    looked_at = []
    real = hn.products
    monkeypatch.setattr(hn, "products", lambda a, b: looked_at.append(len(b)) or real(a, b))
    of, none = np.arange(4), np.full(4, -1)
    low, high = np.full(4, -(2**63)), np.full(4, 2**63 - 1)
    walker, near, score = hn.walk(members, of, low, high, none, candidates, np.arange(20_000), 5)
    assert sum(looked_at) < 2000
    best = np.sort(members @ candidates.T, axis=1)[:, ::-1][:, :5]
    assert (score.reshape(4, 5) == best).all()


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
