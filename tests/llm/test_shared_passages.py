"""Removal of passages shared with earlier documents, against a plain search."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tidyload.llm.arrays import SubstringHashes
from tidyload.llm.shared_passages import remove_shared_passages, window_keys

SCHEMA = "doc_id long, text string, start string, spans int"


def plain_removal(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][at : at + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - width + 1):
            if first[tuple(w[at : at + width])] < i:
                gone |= set(range(at, at + width))
        out[i] = (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    random = np.random.default_rng(3)
    made = lambda n, kinds: [f"w{x}" for x in random.integers(0, kinds, n)]
    passages = [made(30, 50), made(9, 50), ["a"] * 25, ["a", "b"] * 20, made(200, 3)]
    texts: dict[int, str | None] = {}
    for i in range(300):
        parts = []
        for _ in range(random.integers(1, 5)):
            parts += made(random.integers(0, 30), 50)
            whole = passages[random.integers(0, len(passages))]
            a = random.integers(0, len(whole))
            parts += whole[a : a + random.integers(1, 40)]
        texts[i * 3 % 301] = "".join(w + str(random.choice([" ", "\n", "  ", "\t\r"])) for w in parts)
    texts |= {400 + i: texts[3] for i in range(30)}  # exact copies
    texts |= {500: None, 501: "", 502: " \n ", 503: "a " * 5000, 504: "a " * 4000 + "b", 505: "é ü " * 40, 506: "é ü\n" * 40}
    # two words in the order of the Thue-Morse sequence, and the same with the words exchanged
    order = [bin(i).count("1") % 2 for i in range(2048)]
    return texts | {507: " ".join("xy"[i] for i in order), 508: " ".join("yx"[i] for i in order)}


@pytest.mark.parametrize("width", [8, 50])
def test_equals_a_plain_search(spark, texts, width):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in remove_shared_passages(docs, width).collect()}
    want = plain_removal(texts, width)
    assert got == want
    assert sum(gone for _, gone, _ in want.values()) > 1000


def test_empty_table(spark):
    assert remove_shared_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_windows_have_equal_keys_and_long_symbols():
    random = np.random.default_rng(9)
    passage = random.integers(0, 1000, 60).astype(np.uint64)
    words = np.concatenate([part for _ in range(20) for part in (random.integers(0, 1000, random.integers(1, 40)).astype(np.uint64), passage)])
    first = np.zeros(len(words), bool)
    windows = np.arange(len(words) - 49)
    keys, places = window_keys(words, first, windows, 50)
    seen: dict[tuple, int] = {}
    for at in windows:
        assert seen.setdefault(tuple(words[at : at + 50]), keys[at]) == keys[at]
    assert len(np.flatnonzero(np.diff(places))) < len(words) / 3  # many windows share a symbol


def test_regular_strings_have_hashes_of_their_own():
    order = np.array([bin(i).count("1") % 2 for i in range(1024)])
    data = (np.concatenate((order, 1 - order)) + 97).astype(np.uint8)
    hashes = SubstringHashes(256)
    hashes.load(data)
    one, other = hashes.of(np.array([0, 1024]), np.array([1024, 2048]))
    assert one != other
