"""Exact copies, near copies and similar embeddings against plain all-pairs comparisons."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyload.llm import near_dedup
from tidyload.llm.embedding_dedup import differing_signs, embedding_groups
from tidyload.llm.exact_dedup import _split_collisions, drop_exact_copies, exact_groups
from tidyload.llm.near_dedup import drop_near_copies, near_groups
from tidyload.sinks.folders import Workspace
from tidyload.sources.tables import read_table

DOCS = "doc_id long, text string, digest string, n_shingles int, component string"


def documents(spark, texts, first=1):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts, first)], DOCS)


def components(nodes, links):
    """The smallest node that each node reaches."""
    smallest = {n: n for n in nodes}

    def top(n):
        while smallest[n] != n:
            n = smallest[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        smallest[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def expected_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        d: (min(ids), len(ids), d == min(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids
    }


def shingles(text, words):
    found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def expected_near(rows, words, percent):
    sets = {d: shingles(t, words) for d, t in rows}
    holders = defaultdict(set)
    for d, s in sets.items():
        for shingle in s:
            holders[shingle].add(d)
    links = []
    for a, s in sets.items():
        overlaps = defaultdict(int)
        for shingle in s:
            for b in holders[shingle]:
                overlaps[b] += 1
        links += [(a, b) for b, n in overlaps.items() if a < b and 100 * n >= percent * (len(s) + len(sets[b]) - n)]
    named = components(sets, links)
    return {d: (len(s), named[d], named[d] == d) for d, s in sets.items()}


def by_id(rows):
    return {r[0]: tuple(r[1:]) for r in rows.collect()}


ODD_TEXTS = [
    None, "", " ", "  \t", "one  two", "one two", "one\ttwo", "One two", "one two ", " ", "one two", "a\x00b", "a\x00b", "é", "é",
    "word " * 50_000, "word\n" * 50_000,
]


def test_exact_groups_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    want = expected_exact(enumerate(ODD_TEXTS, 1))
    assert by_id(exact_groups(docs)) == want
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, w in want.items() if w[2]}


def test_exact_groups_of_stored_documents(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert by_id(exact_groups(docs)) == expected_exact(rows)


def test_texts_that_only_share_a_digest_are_split(spark):
    decided = spark.createDataFrame([(i, b"d", 1, 4) for i in (1, 2, 3, 4)], "doc_id long, digest binary, keep_id long, group_size long")
    differing = spark.createDataFrame([(1, 2, "other"), (1, 4, "other")], "keep_id long, doc_id long, text string")
    split = _split_collisions(decided, differing).select("doc_id", "keep_id", "group_size")
    assert by_id(split) == {1: (1, 2), 3: (1, 2), 2: (2, 2), 4: (2, 2)}


@pytest.mark.parametrize("operator", [exact_groups, near_groups])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def varied_texts():
    """Chains of edited texts around the threshold, copies, and texts of common phrases."""
    draw = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [*ODD_TEXTS, "one two three", "ONE two three", "one two three four", "one two"]
    for size in (6, 20, 60, 200):
        for _ in range(6):
            text = list(draw.choice(vocabulary, size))
            for _ in range(8):
                texts.append(" ".join(text))
                for _ in range(max(1, size // 50)):
                    text[draw.integers(size)] = str(draw.choice(vocabulary))
    common = [" ".join(draw.choice(vocabulary, 25)) for _ in range(4)]
    texts += [" ".join([*common, *draw.choice(vocabulary, int(n))]) for n in draw.integers(1, 12, 60)]
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_groups_equal_all_pairs(spark, words, percent):
    texts = varied_texts()
    assert by_id(near_groups(documents(spark, texts), words, percent)) == expected_near(enumerate(texts, 1), words, percent)


def test_near_groups_of_stored_documents(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = expected_near(rows, 3, 85)
    assert by_id(near_groups(docs, 3, 85)) == want
    assert drop_near_copies(docs, 3, 85).count() == sum(kept for *_, kept in want.values())


def test_embedding_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        centre = draw.standard_normal(24)
        for _ in range(12):
            rows.append([int(draw.integers(2)), (centre + draw.standard_normal(24) * draw.choice([0.0, 0.1, 0.14])).tolist()])
    rows += [[None, rows[0][1]], [0, None], [0, []], [0, [0.0] * 24], [0, [float("nan")] * 24], [0, [None] + [1.0] * 23]]
    rows += [[0, [float("inf")] + [1.0] * 23], [0, [1.0] * 24], [0, [2.0] * 24], [1, [1.0] * 24], [0, [1.0] * 8], [0, [1e-200] * 24]]
    table = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "vec_id long, label int, embedding array<double>, hash string")
    usable = {
        i: (label, np.array(v)) for i, (label, v) in enumerate(rows)
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    }
    unit = {i: (label, (v / np.abs(v).max()) / np.linalg.norm(v / np.abs(v).max())) for i, (label, v) in usable.items()}
    links = [
        (a, b) for a, (la, x) in unit.items() for b, (lb, y) in unit.items() if a < b and la == lb and len(x) == len(y) and x @ y >= 0.98
    ]
    named, count = components(range(len(rows)), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert len(links) > 100
    assert by_id(embedding_groups(table)) == {i: (count[i], named[i], named[i] == i) for i in range(len(rows))}
    assert embedding_groups(table.limit(0)).collect() == []


@pytest.mark.parametrize("listed", [2, 64])
def test_values_held_by_many_documents_still_link_them(spark, monkeypatch, listed):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", 2)
    monkeypatch.setattr(near_dedup, "LISTED", listed)
    texts = varied_texts()
    assert by_id(near_groups(documents(spark, texts), 3, 85)) == expected_near(enumerate(texts, 1), 3, 85)


def test_rarest_shingles_find_similar_sets_without_comparing_a_whole_group(spark, monkeypatch):
    """Sets made up for the test: they share a common part, and some have a near copy."""
    monkeypatch.setattr(near_dedup, "LISTED", 8)
    rng = np.random.default_rng(5)
    common = rng.integers(-(2**62), 2**62, 70)
    sets = {i: np.unique(np.concatenate([common, rng.integers(-(2**62), 2**62, 30)])) for i in range(200)}
    sets |= {200 + i: np.unique(np.concatenate([sets[i][:95], rng.integers(-(2**62), 2**62, 5)])) for i in range(40)}
    sets |= {240 + i: np.unique(np.concatenate([common, rng.integers(-(2**62), 2**62, 3)])) for i in range(20)}
    rows = [(i, i % 3 == 0, bytearray(s.tobytes())) for i, s in sets.items()]
    work = Workspace(spark, "rarest-test")
    rarest = near_dedup._rarest_shingles(spark.createDataFrame(rows, "doc_id long, settled boolean, shingles binary"), 85, work)
    pairs, crowded = near_dedup._pairs_by_rarest(rarest, 85, work)
    found = {frozenset(r) for r in pairs.collect()}
    crowded = {r.doc_id for r in crowded.collect()}
    for a in sets:
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if (a % 3 or b % 3) and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                assert frozenset((a, b)) in found or {a, b} <= crowded
    assert len(found) < 400
    assert crowded <= set(range(240, 260))


def test_pairs_at_the_threshold_pass_by_their_signs_and_unrelated_ones_do_not():
    rng = np.random.default_rng(5)
    planes = rng.standard_normal((64, 240))
    x, y = rng.standard_normal((2, 20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    differing = lambda z: ((x @ planes > 0) != (z @ planes > 0)).sum(axis=1)
    allowed = differing_signs(240, 0.98)
    assert differing(0.98 * x + np.sqrt(1 - 0.98**2) * y).max() <= allowed < differing(y).min()
