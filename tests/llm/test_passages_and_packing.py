"""Repeated passages against a plain search of all windows; packing by putting texts together again."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidyload.llm import repeats
from tidyload.llm.packing import hilbert_keys, pack
from tidyload.llm.repeats import remove_repeats, without_repeats
from tidyload.llm.suffixes import _words, common_prefixes, suffix_array
from tidyload.sources.tables import read_table

DOCS = "doc_id long, text string, spans string, n_chars int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in enumerate(texts)], DOCS)


def expected_cuts(rows, length):
    texts = {d: (t or "").encode() for d, t in rows}
    met = Counter(hash(t[i : i + length]) for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for d, t in texts.items():
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if met[hash(t[i : i + length])] > 1:
                gone[i + 1 : i + 1 + length] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out[d] = (len(t), len(t) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), sha256(kept).hexdigest())
    return out


def found_cuts(docs, length):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).hexdigest()) for r in remove_repeats(docs, length).collect()}


def passages():
    """Texts that share passages of many lengths, periodic texts, and texts with one long core."""
    draw = np.random.default_rng(11)
    text = lambda n: "".join(draw.choice(list("abcdefgh é"), n))
    shared = [text(n) for n in (90, 99, 100, 101, 250, 400)]
    out = [None, "", "ab" * 300, "x" * 1000, "x" * 99, shared[3], text(5000)]
    for _ in range(60):
        parts = [text(int(draw.integers(1, 200)))]
        for i in draw.integers(0, len(shared), 3):
            parts += [shared[i], text(int(draw.integers(0, 80)))]
        out.append("".join(parts))
    core = text(70)
    out += [text(60)[: int(draw.integers(20, 60))] + core + text(60) for _ in range(40)]
    return out


@pytest.mark.parametrize("shard", [repeats.SHARD, 3])
def test_removed_bytes_equal_a_search_of_all_windows(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    texts = passages()
    assert found_cuts(documents(spark, texts), 100) == expected_cuts(enumerate(texts), 100)


def test_repeats_in_stored_documents(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found_cuts(docs, 400) == expected_cuts(rows, 400)


def test_documents_keep_their_columns_without_repeats(spark):
    docs = documents(spark, ["a" + "é" * 300, "b" + "é" * 300, "short", None])
    left = without_repeats(docs)
    assert left.dtypes == docs.dtypes
    assert {(r.doc_id, r.text, r.n_chars) for r in left.collect()} == {(0, "a", 1), (1, "b", 1), (2, "short", 5), (3, None, 0)}
    assert without_repeats(docs.limit(0)).collect() == []


def test_suffix_arrays_are_sorted_and_share_what_they_say():
    for data in (b"banana", b"a" * 50, b"abcab" * 9, bytes(range(256)), b"\x00\x00\x01\x00"):
        text = np.frombuffer(data, np.uint8)
        words = _words(text)
        order = suffix_array(text, words)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = common_prefixes(text, words, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_the_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(keys := hilbert_keys(cells, 3))
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def check_pieces(pieces, texts, length):
    """Sequences have no gaps or overlaps, and each document's pieces make up its ids."""
    model = Tokenizer.from_file(TOKENIZER)
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
        assert len(ids) == p.length > 0
        of_document[p.doc_id].append((p.start, ids, p.doc_tokens))
        of_sequence[p.sequence_id].append((p.offset, p.length))
    assert of_document.keys() == texts.keys()
    for d, text in texts.items():
        want, at = [*model.encode(text or "", add_special_tokens=False).ids, 1], 0
        for start, ids, total in sorted(of_document[d]):
            assert (start, total) == (at, len(want)) and want[at : at + len(ids)] == ids
            at += len(ids)
        assert at == len(want)
    assert sorted(of_sequence) == list(range(len(of_sequence)))
    for number, found in of_sequence.items():
        at = 0
        for offset, size in sorted(found):
            assert offset == at
            at += size
        assert at == length or number == len(of_sequence) - 1 and at < length


ODD_TEXTS = [
    None, "", " ", "a", "it's  'tis 'sunny ''s", "x\n\n  y \t z ", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "12 345a6", "日本語 テスト", "🙂🙂 é",
    "word " * 30_000, "word", "word", " 's 're'll", "　 x y",
]


def test_packed_pieces_rebuild_every_document(spark):
    check_pieces(pack(documents(spark, ODD_TEXTS), TOKENIZER).collect(), dict(enumerate(ODD_TEXTS)), 2048)
    assert pack(documents(spark, []), TOKENIZER).collect() == []


def test_packing_stored_documents(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    check_pieces(pack(docs, TOKENIZER).collect(), {r.doc_id: r.text for r in docs.collect()}, 2048)
