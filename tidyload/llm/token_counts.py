"""How many tokens texts have, by byte-pair merging that never names a token.

A piece starts as one symbol per byte. The pair of neighbours with the lowest merge rank is
taken from a heap again and again and joined in a linked list, until no known pair is left;
the count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.llm.arrays import text_slices
from tidyload.llm.pretokens import SPACE, PieceMemory, character_classes, cut_specials, joined_codes, piece_starts


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself for
    visible Latin-1 characters, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of pieces under a byte-level merge list with word ends."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str):
        number: dict[str, int] = {}
        of = lambda symbol: number.setdefault(symbol, len(number))
        self._inner = [of(s) for s in byte_symbols()]
        self._last = [of(s + word_end) for s in byte_symbols()]
        self._merges = {(of(a), of(b)): (rank, of(a + b)) for rank, (a, b) in enumerate(merges)}

    def count(self, piece: str) -> int:
        data = piece.encode()
        symbols = [self._inner[b] for b in data]
        symbols[-1] = self._last[data[-1]]
        merges, size = self._merges, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*found, i, i + 1) for i in range(size - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        left = size
        while heap:
            _, joined, a, b = heappop(heap)
            if after[a] != b or symbols[b] < 0 or merges.get((symbols[a], symbols[b]), (0, -1))[1] != joined:
                continue  # one of the two has been merged meanwhile
            symbols[a], symbols[b] = joined, -1
            after[a] = after[b]
            left -= 1
            if after[a] < size:
                before[after[a]] = a
                if found := merges.get((joined, symbols[after[a]])):
                    heappush(heap, (*found, a, after[a]))
            if before[a] >= 0 and (found := merges.get((symbols[before[a]], joined))):
                heappush(heap, (*found, before[a], a))
        return left


def read_vocabulary(path: str) -> tuple[list[tuple[str, str]], str, list[str]]:
    """(merges, word end, special strings) of a tokenizer file for lower-cased words."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    return merges, spec["model"]["end_of_word_suffix"], [t["content"] for t in spec["added_tokens"]]


def normalise(text: str) -> str:
    """Composed and lower-cased letter by letter: a capital sigma never becomes a final one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``vocabulary`` is the path of a tokenizer file, read where the job is started. Special
    strings inside texts count as one token each. Null texts count as empty.
    """
    merges, word_end, specials = read_vocabulary(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(shared.value, word_end)
        memory = PieceMemory()
        for batch in batches:
            for rows, _, offsets in text_slices(batch, "text"):
                texts = batch.column("text")[rows].fill_null("").to_pylist()
                parts, owner, special = cut_specials(texts, specials)
                codes, at = joined_codes([normalise(p) for p in parts])
                starts = piece_starts(codes, at, keep_spaces=False)
                ends = np.append(starts[1:], len(codes))
                words = character_classes()[codes[starts]] != SPACE
                starts, ends = starts[words], ends[words]
                tokens = np.bincount(owner[special >= 0], minlength=len(texts))
                if len(starts):
                    of = owner[np.searchsorted(at, starts, "right") - 1]
                    tokens = tokens + np.bincount(of, memory.of(codes, starts, ends, lambda pieces: map(counter.count, pieces)), len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows], "n_bytes": np.diff(offsets), "n_tokens": tokens,
                })

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
