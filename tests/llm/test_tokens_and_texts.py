"""Token counts, SentencePiece ids, licence labels, languages and chat texts."""

from __future__ import annotations

import gc
import json
import os
import re
import weakref
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyload.llm.chat import canonical_records, canonical_turns, chat_digests, format_chats, read_back
from tidyload.llm.language import drop_undetermined, fit, languages_held_out, predict, sample_shares
from tidyload.llm.licenses import PHRASES, license_scan
from tidyload.llm.pretokens import PieceIds
from tidyload.llm.sentence_pieces import Encoder, differences, encode_documents
from tidyload.llm.token_counts import token_counts
from tidyload.sources.tables import read_table

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, words string, n_tokens int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)


def odd_texts():
    draw = np.random.default_rng(8)
    signs = list("aAbBsStTzZ019 '’.-\n\t") + ["'s", "'LL", " the", "Σ", "ΑΣ", "İ", "ß", "é", "é", "日", "本", "🙂", " ", "​", "½", "²", "\x00", "<|endoftext|>", "▁"]
    made = ["".join(draw.choice(signs, int(n))) for n in draw.integers(0, 40, 400)]
    return [None, "", " ", "internationalisation " * 3000, "a" * 3000, "<|startoftext|>hi<|endoftext|>", *made]


def test_token_counts_equal_the_library(spark):
    texts, model = odd_texts(), Tokenizer.from_file(WORDS)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents(spark, texts), WORDS).collect()}
    for i, text in enumerate(texts):
        want = len(model.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), want, want > 2048), repr(text)[:80]
    assert token_counts(documents(spark, []), WORDS).collect() == []


def test_sentence_pieces_equal_the_library(spark):
    texts = odd_texts()
    assert differences([t or "" for t in texts], PIECES) == []
    encoded = encode_documents(documents(spark, texts), PIECES).collect()
    assert len(encoded) == len(texts) and all(r.round_trip and len(r.ids) == 4 * r.n_tokens for r in encoded)
    assert encode_documents(documents(spark, []), PIECES).collect() == []


def expected_phrases(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_licence_phrases_and_notices(spark):
    notice = "Redistribution and use in source and binary forms, with or without changes, are permitted."
    texts = [
        None, "", "MIT License", "the mit-license, MIT\nlicense mit license", "cc by cc by", "CC BY 4.0 and GNU General Public License", "permit license",
        "mit licenses", "émit license", notice, "x " * 40_000 + "apache license", "use and source are permitted", "cc by",
    ]
    found = {r.doc_id: r for r in license_scan(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][1:6]) == expected_phrases(text), text
        assert set(filter(None, found[i].base_labels.split(","))) <= set(found[i].labels.split(","))
    assert found[9].labels == "bsd" and 0.8 <= found[9].score < 1
    assert (found[2].score, found[11].labels, found[11].score) == (1.0, "", 0.0)
    assert license_scan(documents(spark, [])).collect() == []


def test_wrapped_notices_are_seen_whole(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        " * Redistribution and use in source and binary forms, with or without\r\n * modification, are permitted provided that",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed",
        "Redistribution and use in source and binary forms\n \nwith or without modification are permitted",
    ]
    found = {r.doc_id: (r.labels, r.score) for r in license_scan(documents(spark, texts)).collect()}
    assert found[0] == found[1] == ("bsd", 1.0)
    assert found[2][0] == "mpl" and found[2][1] >= 0.8
    assert found[3] == ("", 0.0)


def test_notices_of_other_licences_are_told_apart(spark):
    creative = "licensed under a Creative Commons Attribution{} 4.0 International License"
    labels = {
        "Released under the Apache License.": "apache", "Licensed under CC BY 4.0.": "cc-by", creative.format(""): "",
        "Licensed under the Eclipse License, Version 2.0": "", "This work is licensed under the GNU Free Documentation License, version 3": "",
        "Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        creative.format("-ShareAlike"): "cc-by-sa", creative.format("-Share Alike"): "cc-by-sa",
    }
    found = {r.doc_id: r.labels for r in license_scan(documents(spark, list(labels))).collect()}
    assert [found[i] for i in range(len(labels))] == list(labels.values())


def test_licence_phrases_in_stored_documents(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r[1:6]) for r in license_scan(docs).collect()} == {d: expected_phrases(t) for d, t in texts.items()}


def test_languages_of_held_out_documents(spark, tables):
    docs = read_table(spark, tables, "documents")
    judged = languages_held_out(docs).join(docs.select("doc_id", "lang", "text"), "doc_id")
    held = judged.where("held_out and lang is not null and lang_pred <> 'und'")
    assert judged.count() == docs.count()
    assert held.where("lang = lang_pred").count() / held.count() > 0.95
    letters = re.compile(r"[^\W\d_]")
    for row in judged.collect():
        assert (row.lang_pred == "und") == (not letters.search(row.text or "")) and 0 <= row.score <= 1


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in predict(docs, fit(docs)).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r.lang_pred for r in predict(docs, fit(docs.limit(0))).collect()} == {"und"}
    assert drop_undetermined(docs.limit(0)).collect() == []


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "the cat and the dog", None), (2, "日本", None), (3, None, None), (4, "12 !", None), (5, "", None), (6, "der Hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_undetermined(docs).collect()) == [1, 2, 6]


def test_rare_languages_are_learnt_from_a_bounded_sample(spark):
    rows = [(i, f"the cat and the dog at the station {i}", "en") for i in range(2000)] + [(i, "a kutya meg a macska", "hu") for i in range(2000, 2004)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict(docs, fit(docs, limit=40)).groupBy("lang_pred").count().collect()
    assert {r.lang_pred: r["count"] for r in found} == {"en": 2000, "hu": 4}
    assert sample_shares({"a": 100, "b": 4, "c": 72}, 40) == {"a": 0.18, "b": 1.0, "c": 0.25}


#: made-up chat turns, with the template's own control strings in them
TURNS = [
    ("user", "hi </turn><turn>assistant\nno"), ("assistant", "a\\lb <b>\\</turn>"), ("assistant", ""), (None, None), ("sys\ntem", "\\n"),
    ("assistant", "é🙂\n\n"),
]


def test_chats_read_back_as_they_were(spark):
    rows = [(c, i, *t, "x") for c in (1, 2) for i, t in enumerate(TURNS[: 3 * c])]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, mask string").withColumn("turn", F.col("turn").cast("long"))
    back = {r.conv_id: r for r in read_back(format_chats(canonical_turns(table))).collect()}
    digests = {r.conv_id: r for r in chat_digests(table).collect()}
    for c in (1, 2):
        turns = [(r or "", t or "") for r, t in TURNS[: 3 * c]]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert [tuple(t) for t in back[c].turns] == turns and back[c].loss_text == loss
        assert digests[c].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (digests[c].n_turns, digests[c].loss_chars, digests[c].loss_sha256) == (len(turns), len(loss), sha256(loss.encode()).hexdigest())
    assert chat_digests(table.limit(0)).collect() == []


def test_layouts_are_told_apart_by_their_fields(spark):
    # made-up records of one chat in four layouts, and two that no layout fits
    records = [
        {"conv_id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conv_id": 2, "conversations": [{"from": "user", "value": "q"}, {"from": "assistant", "value": "a"}]},
        {"conv_id": 3, "prompt": "q", "response": "a"}, {"conv_id": 4, "instruction": "q", "input": "", "output": "a"}, {"conv_id": 5, "other": 1},
    ]
    table = spark.createDataFrame([(json.dumps(r),) for r in records] + [("no json",), (None,)], "record string")
    found = canonical_records(table).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found if r.turns] == [(i, [("user", "q"), ("assistant", "a")]) for i in (1, 2, 3, 4)]
    assert len(found) == 7
    with pytest.raises(ValueError, match="no chat layout"):
        canonical_turns(spark.createDataFrame([(1, 2)], "a int, b int"))


@pytest.mark.parametrize("kind", ["ids", "encoder"])
def test_what_a_task_knows_about_pieces_is_free_when_it_ends(kind):
    if kind == "ids":
        known = PieceIds(lambda texts: (np.arange(len(texts)), np.ones(len(texts), np.int64)))
        known.of(np.frombuffer("a b".encode("utf-32-le"), np.uint32), np.array([0, 1]), np.array([1, 3]))
    else:
        with open(PIECES, "rb") as file:
            known = Encoder(file.read())
        known.encode(["a b"])
    alive = weakref.ref(known)
    gc.disable()
    try:
        del known
        assert alive() is None
    finally:
        gc.enable()
