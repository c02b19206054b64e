"""Language identification with a naive Bayes model over hashed character n-grams.

The model is multinomial: per language, how often each hashed n-gram of one to three
characters occurs. It is fitted on labelled documents, broadcast as one matrix of
log-probabilities (buckets x languages), and applied to whole texts in array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.llm.arrays import SubstringHashes, code_points, text_slices
from tidyload.llm.joins import without_rows

UNDETERMINED = "und"
WIDTHS = (1, 2, 3)
BUCKET_BITS = 16
#: documents that the model is fitted on at most, chosen per language by a hash of their id
TRAINING_DOCUMENTS = 20_000
SMOOTHING = 0.1
#: bytes of text scored at once, which bounds a task's memory
SCORED_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probability: np.ndarray  # buckets x languages
    log_prior: np.ndarray


#: for documents without labels: every text with a letter is in some language
ANY_LANGUAGE = LanguageModel(("any",), np.zeros((1 << BUCKET_BITS, 1)), np.zeros(1))


def _grams(hashes: SubstringHashes, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width: the bucket of every n-gram, and each text's first and last+1 n-gram."""
    codes, at = code_points(data, offsets)
    hashes.load(codes)
    for width in WIDTHS:
        buckets = (hashes.windows(width) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        yield buckets, np.minimum(at[:-1], len(buckets)), np.minimum(np.maximum(at[1:] - width + 1, at[:-1]), len(buckets))


def sample_shares(sizes: dict[str, int], limit: int) -> dict[str, float]:
    """The share of each group to take so that all take ``limit`` rows together at most:
    small groups are taken whole, and the others have equal parts of what is left."""
    shares, left = {}, float(limit)
    for done, (name, size) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        taken = min(size, left / (len(sizes) - done))
        shares[name], left = taken / size, left - taken
    return shares


def fit(labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model on (doc_id, text, lang) rows; rows with a null lang are ignored.

    Above ``limit`` rows, a share of each language by a hash of the id is used, ``limit`` in
    all in expectation; rare languages are used whole. No rows give a model without languages.
    """
    labelled = labelled.where("lang is not null")
    per_language = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy("lang").collect()
    languages = tuple(r["lang"] for r in per_language)
    total = sum(r["n"] for r in per_language)
    below = [(name, round(share * 1_000_000)) for name, share in sample_shares({r["lang"]: r["n"] for r in per_language}, limit).items()]
    shares = labelled.sparkSession.createDataFrame(below, "lang string, below long")
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("below"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHashes(0x110000)
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            of = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            for rows, data, offsets in text_slices(batch, "text"):
                for buckets, first, last in _grams(hashes, data, offsets):
                    for language, a, b in zip(of[rows], first, last):
                        counts[language] += np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": language, "bucket": bucket, "n": counts[language, bucket]})

    sums = chosen.select("text", "lang").mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = sums.toArrow()  # one row per language and bucket at most
    counts = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    counts[found["bucket"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
    prior = np.array([r["n"] for r in per_language], float) / max(total, 1)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(prior))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the probability of the prediction) of every document.

    The text alone decides. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if the model knows no language.
    """
    languages = model.languages
    shared = docs.sparkSession.sparkContext.broadcast((model.log_probability, model.log_prior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (log_probability, log_prior), hashes = shared.value, SubstringHashes(0x110000)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SCORED_BYTES):
                total = np.tile(log_prior, (len(offsets) - 1, 1))
                for buckets, first, last in _grams(hashes, data, offsets):
                    for i in range(len(languages)):
                        sums = np.concatenate(([0.0], np.cumsum(log_probability[:, i][buckets])))
                        total[:, i] += sums[last] - sums[first]
                texts = batch.column("text")[rows].to_pylist()
                known = np.array([bool(languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
                best = total.argmax(axis=1) if languages else np.zeros(len(total), int)
                odds = np.exp(total - total.max(axis=1, initial=-np.inf, keepdims=True)) if languages else np.ones((len(total), 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows],
                    "lang_pred": pa.array([languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                    "score": np.where(known, 1 / odds.sum(axis=1), 0.0),
                })

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def fold(doc_id: Column) -> Column:
    """0 to 4: which fifth of the documents an id belongs to; fold 0 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def fit_without_held_out(docs: DataFrame) -> LanguageModel:
    """The model of all labelled documents but those of fold 0."""
    return fit(docs.where(fold(F.col("doc_id")) != 0))


def languages_held_out(docs: DataFrame) -> DataFrame:
    """Predictions for all documents by a model that never saw fold 0, with ``held_out``
    telling which documents those are, so accuracy can be measured on them."""
    return predict(docs, fit_without_held_out(docs)).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no recognisable language.

    If the model knows no language, as without any labels, only texts that are null or have
    no letter go.
    """
    model = fit_without_held_out(docs)
    judged = predict(docs, model if model.languages else ANY_LANGUAGE)
    return without_rows(docs, judged.where(F.col("lang_pred") == UNDETERMINED), "doc_id")
