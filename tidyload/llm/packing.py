"""Packing documents into training sequences along a space-filling curve.

A document's tokens are hashed to a short vector, whose cell on a grid has a place on the
Hilbert curve. Documents are sorted by that place, so neighbours in the sorted table use
similar words, and are cut into sequences one after another without gaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyload.llm.arrays import mix, text_slices
from tidyload.llm.joins import join_counted
from tidyload.llm.pretokens import PieceIds, cut_specials, encode_words, joined_codes, piece_starts
from tidyload.sinks.folders import Workspace

DIMENSIONS, GRID_BITS = 4, 12
END_OF_DOCUMENT = 1
#: documents cut at once, to hold few of their ids twice
ROWS_AT_ONCE = 500
#: bytes of text encoded at once, which bounds a task's memory
ENCODED_BYTES = 1 << 18


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of grid coordinates below 2 ** bits."""
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        q, below = 1 << bit, (1 << bit) - 1
        for i in range(len(x)):
            turn = (x[i] & q) > 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(turn, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip = np.where((x[-1] & (1 << bit)) > 0, flip ^ ((1 << bit) - 1), flip)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ flip) >> bit) & 1)
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents, whose token ids lie between ``offsets``."""
    signs = mix(ids.astype(np.uint64))
    lengths = np.maximum(np.diff(offsets), 1)
    cells = []
    for d in range(DIMENSIONS):
        sums = np.concatenate(([0], np.cumsum(((signs >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1)))
        mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / lengths
        cells.append(((np.tanh(4 * mean) + 1) / 2 * ((1 << GRID_BITS) - 1)).astype(np.int64))
    return hilbert_keys(np.stack(cells, axis=1), GRID_BITS)


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> Tokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return Tokenizer.from_str(spec)


def tokenised(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, curve key, doc_tokens and the ids with the end-of-document id, packed in 16 bits
    each where the vocabulary allows it, else in 32."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and threads hold memory each
        model = _tokenizer(shared.value)
        narrow = "<u2" if model.get_vocab_size() <= 1 << 16 else "<u4"
        added = {t.content: i for i, t in model.get_added_tokens_decoder().items()}
        names, numbers = list(added), np.array(list(added.values()), np.int64)
        pieces = PieceIds(lambda texts: encode_words(model, texts))
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text", ENCODED_BYTES):
                texts = batch.column("text")[rows].fill_null("").to_pylist()
                parts, owner, special = cut_specials(texts, names)
                codes, at = joined_codes(parts)
                starts = piece_starts(codes, at, keep_spaces=True)
                ids, runs = pieces.of(codes, starts, np.append(starts[1:], len(codes)) if len(starts) else starts)
                part_ends = runs[np.searchsorted(starts, at[1:])]
                marks = np.flatnonzero(special >= 0)
                text_ends = part_ends[np.searchsorted(owner, np.arange(len(texts)), "right") - 1]
                added_at = np.concatenate((part_ends[marks], text_ends))
                added_ids = np.concatenate((numbers[special[marks]], np.full(len(texts), END_OF_DOCUMENT)))
                order = np.lexsort((np.concatenate((marks * 2, np.searchsorted(owner, np.arange(len(texts)), "right") * 2 - 1)), added_at))
                ids = np.insert(ids, added_at[order], added_ids[order])
                ends = text_ends + np.cumsum(np.bincount(owner[marks], minlength=len(texts)) + 1)
                offsets = np.concatenate(([0], ends))
                packed = ids.astype(narrow)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows], "key": curve_keys(ids, offsets), "doc_tokens": np.diff(offsets),
                    "ids": pa.array([packed[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                })

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, key long, doc_tokens long, ids binary")


def _running_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens before each document in its partition."""
    total = 0
    for batch in batches:
        lengths = batch.column("doc_tokens").to_numpy()
        ends = total + np.cumsum(lengths)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "part": batch.column("part"), "first": ends - lengths, "end": ends})
        total = int(ends[-1]) if len(ends) else total


def pack(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens; only the last has room left.

    One row per piece: doc_id, start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    ``tokenizer`` is the path of a tokenizer file, read where the job is started. Each
    document ends with the id 1; null and empty texts are that id alone. An empty table
    gives no pieces.
    """
    work = Workspace(docs.sparkSession, "packing")
    tokens = work.write(tokenised(docs, tokenizer), "tokens")
    sort = ["key", "doc_id"]
    ordered = tokens.select("doc_id", "key", "doc_tokens").repartitionByRange(*sort).sortWithinPartitions(*sort)
    ordered = ordered.select("doc_id", "doc_tokens", F.spark_partition_id().alias("part"))
    starts = work.write(ordered.mapInArrow(_running_starts, "doc_id long, part int, first long, end long"), "starts")
    before, total = [], 0
    for row in starts.groupBy("part").agg(F.max("end").alias("tokens")).orderBy("part").collect():  # a row per partition
        before.append((row["part"], total))
        total += row["tokens"]
    parts = docs.sparkSession.createDataFrame(before, "part int, before long")
    placed = work.write(
        starts.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("position")), "placed"
    )
    work.drop("starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            sizes, positions = batch.column("doc_tokens").to_numpy(), batch.column("position").to_numpy()
            first, last = positions // length, (positions + sizes - 1) // length
            row = np.repeat(np.arange(len(sizes)), last - first + 1)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
            sequence = first[row] + nth
            start = np.maximum(sequence * length - positions[row], 0)
            end = np.minimum((sequence + 1) * length - positions[row], sizes[row])
            ids = [np.frombuffer(i.as_buffer(), f"<u{len(i.as_buffer()) // n}") for i, n in zip(batch.column("ids"), sizes.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start, "length": end - start,
                "ids": pa.array([ids[r][a:b].astype("<u4").tobytes() for r, a, b in zip(row, start.tolist(), end.tolist())], pa.binary()),
                "doc_tokens": sizes[row], "sequence_id": sequence, "offset": positions[row] + start - sequence * length,
            })

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return join_counted(tokens.drop("key"), placed, "doc_id").mapInArrow(cut, schema)
