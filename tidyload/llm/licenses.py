"""Licence notices in documents: exact phrases, and near-complete notices by set containment.

The second search is an exact set-similarity join between text blocks (sentences, and
paragraphs without a sentence end) and the notices below. Tokens are ordered by how many blocks of the whole corpus
hold them, rarest first. A block that holds enough of a notice must hold one of the
notice's first (rarest) tokens, must have enough tokens, and the shared token's position in
both orders bounds how much more they can share; what passes is counted exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.sinks.folders import Workspace

#: phrase: label
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: (label, words of a notice, those of them that tell it from other licences' notices), after
#: the notices' usual wording
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu public"),
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("cc-by-sa", "licensed under a creative commons attribution share alike 4 0 international license", "attribution share alike"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla"),
)
CONTAINMENT = 0.8
#: a blank line or the end of a sentence; a single line break only wraps a notice, and "v." belongs to the version after it
BLOCK_END = r"\n\s*\n|(?<=[.!?])(?<!\b[vV]\.)\s+"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each with a space before and after it."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), NOT_WORD, " ")


def _words_in(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long") - 1


def phrase_places(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, and of all places of the base phrases: n_base, first_word,
    last_word (null if none) and the array base."""
    words = docs.select("doc_id", spaced_words(F.coalesce("text", F.lit(""))).alias("words"))
    places = words.select("doc_id", "words", _words_in(F.col("words")).alias("n_words"))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        # the text around each place; the spaces stay with it, as neighbouring places share one
        around = F.split("words", f"(?<= ){phrase}(?= )")
        there = F.contains("words", F.lit(f" {phrase} "))
        counts.append(F.when(there, F.size(around) - 1).otherwise(0).cast("long"))
        firsts.append(F.when(there, _words_in(around[0])))
        lasts.append(F.when(there, F.col("n_words") - _words_in(F.element_at(around, -1)) - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    return places.select(
        "doc_id", "n_words", reduce(Column.__add__, counts).alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"),
    )


def notices_held(docs: DataFrame, work: Workspace, threshold: float = CONTAINMENT) -> DataFrame:
    """doc_id, label and containment for every notice of which a block of the document
    holds at least the share ``threshold`` of the distinct words, and all that tell it apart."""
    notices = [(i, label, sorted(set(words.split())), telling.split()) for i, (label, words, telling) in enumerate(NOTICES)]
    known = F.array(*map(F.lit, sorted({w for _, _, words, _ in notices for w in words})))
    cut = docs.select("doc_id", F.explode(F.split("text", BLOCK_END)).alias("block"))
    blocks = work.write(
        cut.select("doc_id", F.array_intersect(known, F.split(spaced_words(F.col("block")), " ")).alias("tokens"))
        .where(F.size("tokens") > 0),
        "blocks",
    )
    frequency = blocks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("blocks"))
    # one row per distinct word of the notices
    order = [r["token"] for r in frequency.orderBy("blocks", "token").collect()]
    if not order:
        return docs.select("doc_id", F.lit("").alias("label"), F.lit(0.0).alias("containment")).where("false")
    rank = {token: i for i, token in enumerate(order)}
    rows = []
    for number, label, words, telling in notices:
        ordered = sorted(words, key=lambda w: rank.get(w, -1))
        needed = math.ceil(threshold * len(ordered))
        for place, token in enumerate(ordered[: len(ordered) - needed + 1]):
            rows.append((number, label, ordered, telling, needed, place, token))
    schema = "notice int, label string, words array<string>, telling array<string>, needed int, place int, token string"
    prefixes = docs.sparkSession.createDataFrame(rows, schema)
    fewest = min(r[4] for r in rows)
    ranked = F.array(*map(F.lit, order))
    long_enough = blocks.where(F.size("tokens") >= fewest).select("doc_id", F.array_intersect(ranked, "tokens").alias("tokens"))
    met = long_enough.select("doc_id", "tokens", F.posexplode("tokens").alias("position", "token")).join(F.broadcast(prefixes), "token")
    possible = met.where(
        (F.size("tokens") >= F.col("needed"))
        & (F.col("place") + F.least(F.size("tokens") - F.col("position"), F.size("words") - F.col("place")) >= F.col("needed"))
    )
    held = F.size(F.array_intersect("tokens", "words"))
    told_apart = F.size(F.array_except("telling", "tokens")) == 0
    return possible.where((held >= F.col("needed")) & told_apart).select("doc_id", "label", (held / F.size("words")).alias("containment"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels and score (the largest share of a notice that one block holds; 1 for a phrase).

    Words are runs of digits, letters and non-ASCII characters after lower-casing A-Z.
    A null text counts as empty; a document without any licence has empty labels, null
    places and score 0. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "license-scan")
    held = work.write(
        notices_held(docs, work).groupBy("doc_id").agg(F.collect_set("label").alias("held"), F.max("containment").alias("containment")),
        "held",
    )
    work.drop("blocks")
    found = phrase_places(docs).join(held, "doc_id", "left")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("held", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
