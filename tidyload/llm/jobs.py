"""One function per job over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    licenses,
    near_dedup,
    packing,
    repeats,
    sentence_pieces,
    shared_passages,
    token_alignment,
    token_counts,
)
from tidyload.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and which one stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 % or more."""
    return near_dedup.near_groups(read_table(spark, folder, "documents"), words=3, percent=85)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the held-out fifth marked."""
    return language.languages_held_out(read_table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embedding_dedup.embedding_groups(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of
    its ids in place of the ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from every document, with a digest of
    what is left."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 2048."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again, with a checksum
    of its ids in place of the ids."""
    encoded = sentence_pieces.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "round_trip")


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies are linked in every document, with a digest of the
    groups in place of the groups."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = token_alignment.align_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest
    )
    return found.withColumnRenamed("groups", "groups_sha256")


def shared_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 50 words that earlier documents have takes from every
    document, with a digest of what is left."""
    cut = shared_passages.remove_shared_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
