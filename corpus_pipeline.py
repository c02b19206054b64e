"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that go on, with their own
columns; the last one returns the pieces of the sequences. ``run`` writes every stage's
result and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyload.llm import exact_dedup, language, near_dedup, packing, repeats, shared_passages
from tidyload.llm.jobs import tokenizer_file
from tidyload.sinks.folders import Workspace, materialize
from tidyload.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.drop_undetermined(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of the texts that occur elsewhere too: long strings, whatever their
    words, then passages of 50 words, which may be shorter and stay in the first document."""
    return shared_passages.without_shared_passages(materialize(repeats.without_repeats(docs), "long-repeats"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("known language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("packed sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    work = Workspace(spark, "corpus-pipeline")
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = work.write(stage(spark, docs, folder), table)
        if before:
            work.drop(before)
        before = table
    return docs
