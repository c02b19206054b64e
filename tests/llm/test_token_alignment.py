"""Alignment of two vocabularies against a plain statement of the rules."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidyload.llm import token_alignment as ta
from tidyload.llm.token_counts import byte_symbols

SCHEMA = "doc_id long, text string, groups string, a int"


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    a_model, b_model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    symbol = {s: i for i, s in enumerate(byte_symbols())}
    as_bytes = lambda piece: bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece[:3] == "<0x" else piece.replace("▁", " ").encode()
    grouped = {}
    for i, text in texts.items():
        grouped[i] = []
        if not text:
            continue
        a = a_model.encode(" " + text, add_special_tokens=False)
        b = b_model.encode(text)
        sides = [bytes(symbol[c] for c in t) for t in a.tokens], [as_bytes(b_model.id_to_piece(x)) for x in b]
        if any(b"".join(side) != (" " + text).encode() for side in sides):
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in sides]
        common, spans = set(ends[0]) & set(ends[1]), ([[]], [[]])
        for side, ids, at in zip(spans, (a.ids, b), ends):
            for x, end in zip(ids, at):
                side[-1].append(x)
                if end in common:
                    side.append([])
        grouped[i] = list(zip(spans[0][:-1], spans[1][:-1]))
    links = {i: Counter((x, y) for left, right in g for x in left for y in right) for i, g in grouped.items()}
    docs = Counter(pair for found in links.values() for pair in found)
    highest: dict[int, int] = {}
    for (x, _), n in docs.items():
        highest[x] = max(n, highest.get(x, 0))
    return {
        i: (
            sum(len(left) for left, _ in g), sum(len(right) for _, right in g), len(g), sum(links[i].values()),
            sum(n for pair, n in links[i].items() if docs[pair] == highest[pair[0]]), sum(n * docs[pair] for pair, n in links[i].items()),
            ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in g),
        )
        for i, g in grouped.items()
    }


def check(spark, texts, files):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in ta.align_tokens(docs, *files).collect()}
    assert got == plain_alignment(texts, files)
    return got


def test_equals_the_plain_rules_on_odd_texts(spark, files, monkeypatch):
    monkeypatch.setattr(ta, "REMEMBERED_TEXT", 300)
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n\n  b's\r\n\tc  d  e", "x▁y", "<|endoftext|> <s></s><unk>", "\x00\x1c \x1c a\x1c b",
        "aaa" * 400, "日本語のテキスト、 です。" * 9, "naïve café \U0001f600\U0001f468‍\U0001f469", "don't we'll I'M", "1234567 89.5 --- !!!", "é 　 x",
        "The quick brown fox. " * 60, "tokenization untokenizable Tokenizer" * 3, "a b \u0085 c",
    ]
    got = check(spark, dict(enumerate(texts)), files)
    assert got[9][:6] == (0,) * 6 and got[9][6] == ""  # the marker itself is not given back


def test_equals_the_plain_rules_on_documents(spark, files, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text").orderBy("doc_id").limit(300).collect()
    got = check(spark, {r.doc_id: r.text for r in rows if r.doc_id is not None}, files)
    assert sum(v[0] for v in got.values()) > 10_000


def test_empty_table(spark, files):
    assert ta.align_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0
