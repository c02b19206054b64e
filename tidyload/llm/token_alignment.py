"""Which tokens of two vocabularies stand for the same stretches of text, corpus-wide.

Both tokenizers encode the same bytes. Where tokens of both end at one byte, a group ends; a
token is linked with all tokens of the other side in its group. A link's weight is the number
of documents that hold this pair of ids linked.

Most groups are one token against the one with the same bytes. A table made beforehand tells
each id's twin in the other vocabulary, so these links are counted in vectors as long as the
vocabulary. Only the pairs of irregular groups are shuffled to be counted.

Both tokenizers start anew at a space after a word, so texts are cut there and each distinct
chunk is encoded and aligned once per task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidyload.llm.arrays import text_slices
from tidyload.llm.joins import join_counted
from tidyload.llm.pretokens import SPACE, PieceMemory, character_classes, joined_codes, take_runs
from tidyload.llm.token_counts import byte_symbols
from tidyload.sinks.folders import Workspace

MARK = "▁"
SLICE = 1 << 18
#: what a task remembers of described chunks at most; then it starts anew
REMEMBERED_TEXT, REMEMBERED_CHUNKS = 1 << 23, 250_000
#: chunks aligned at once, and encoded as one text
CHUNKS_AT_ONCE, JOINED = 1 << 12, 256
#: links of a group that are listed one by one
LARGE_GROUP = 4096


class Vocabularies:
    """Two tokenizers, the bytes of their tokens, and each first id's twin in the second."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their strings in a text are then ordinary text
        of = {symbol: i for i, symbol in enumerate(byte_symbols())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(regex.search(f"[^{MARK}\\s]{MARK}", name) for name in names):
            raise ValueError("the second vocabulary has pieces that go on past the end of a word")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(MARK, " ").encode() for i, name in enumerate(names)
        ]
        self.space = self.b.piece_to_id(MARK)
        usable = [i for i in range(len(names)) if not (self.b.is_control(i) or self.b.is_unknown(i))]
        twin = {self.b_bytes[i]: i for i in sorted(usable, key=self.b.is_byte, reverse=True)}  # a piece goes before a byte
        self.twins = np.array([twin.get(token, -1) for token in self.a_bytes], np.int64)

        self.a_text, self.a_at = _joined_bytes(self.a_bytes)
        self.b_text, self.b_at = _joined_bytes(self.b_bytes)
        #: each id as text before another token of its side, and before what follows the side
        ends = ((len(self.a_bytes), ","), (len(self.a_bytes), "|"), (len(self.b_bytes), ","), (len(self.b_bytes), ";"))
        self.shown = np.array([f"{i}{end}" for size, end in ends for i in range(size)], object)
        self.shown_at = np.concatenate(([0], np.cumsum([size for size, _ in ends])))

    def encode(self, chunks: list[str], sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both vocabularies, the ids of all chunks joined and each chunk's number of ids.

        ``sizes`` are the chunks' lengths in bytes. Chunks begin with a space. Those that do
        not end with white space are encoded together, many as one text.
        """
        alone = [c[-1].isspace() for c in chunks]
        ends = np.cumsum(sizes)
        cuts = [0, *(i for i in range(1, len(chunks)) if alone[i - 1] or i % JOINED == 0), len(chunks)]
        texts = ["".join(chunks[a:b]) for a, b in zip(cuts, cuts[1:])]
        first = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        second = [b or [self.space] for b in self.b.encode([t[1:] for t in texts], num_threads=1)]  # which puts the space back
        out = []
        for found, at in ((first, self.a_at), (second, self.b_at)):
            ids, lengths = _flat(found)
            token_ends = np.cumsum((at[1:] - at[:-1])[ids])
            if len(token_ends) and token_ends[-1] == ends[-1] and np.isin(ends, token_ends).all():
                out.append((ids, np.diff(np.searchsorted(token_ends, ends, "right"), prepend=0)))
        if len(out) == 2:
            return out
        if len(chunks) > 1:  # find the chunks whose bytes do not come back
            half = len(chunks) // 2
            parts = self.encode(chunks[:half], sizes[:half]), self.encode(chunks[half:], sizes[half:])
            return [tuple(np.concatenate(x) for x in zip(*sides)) for sides in zip(*parts)]
        return [_flat(first), _flat(second)]


def _joined_bytes(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in tokens])))


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: bytes) -> Vocabularies:
    """One pair for all tasks that a worker process runs."""
    return Vocabularies(byte_level, pieces)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum())), lengths


def linked_pairs(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of all pairs of tokens of one group; ``of_a`` and ``of_b`` are the
    tokens' groups. Large groups, as repeated characters give, list each pair once."""
    n_a, n_b = np.bincount(of_a, minlength=groups), np.bincount(of_b, minlength=groups)
    first_b = np.cumsum(n_b) - n_b
    large = n_a * n_b > LARGE_GROUP
    token = np.flatnonzero(~large[of_a])
    width = n_b[of_a[token]]
    nth = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    token = np.repeat(token, width)
    found = [(of_a[token], a[token] << 32 | b[first_b[of_a[token]] + nth], np.ones(len(token), np.int64))]
    for group in np.flatnonzero(large):
        (left, times_left), (right, times_right) = (np.unique(x[of == group], return_counts=True) for x, of in ((a, of_a), (b, of_b)))
        pairs = (left[:, None] << 32 | right[None, :]).ravel()
        found.append((np.full(len(pairs), group), pairs, np.outer(times_left, times_right).ravel()))
    return tuple(np.concatenate(x) for x in zip(*found))


class _Growing:
    """Rows that are added at the end, with room kept for more."""

    def __init__(self, *width: int):
        self._room, self._size = np.zeros((1024, *width), np.int64), 0

    def add(self, rows: np.ndarray) -> None:
        size = self._size + len(rows)
        if size > len(self._room):
            room = np.zeros((2 * size, *self._room.shape[1:]), np.int64)
            room[: self._size] = self._room[: self._size]
            self._room = room
        self._room[self._size : size] = rows
        self._size = size

    @property
    def rows(self) -> np.ndarray:
        return self._room[: self._size]


class ChunkAlignments:
    """What a task knows about chunks: ``numbers``, the groups as ``texts``, and the linked
    ``pairs`` with how many ``times`` each occurs, of chunk i from ``at[i]`` on."""

    def __init__(self, vocabularies: Vocabularies):
        self._vocabularies, self._memory = vocabularies, PieceMemory()
        self._clear()

    def _clear(self) -> None:
        self.texts: list[str] = []
        #: per chunk: tokens of both sides, groups, links, and whether it can't be aligned
        self._numbers = _Growing(5)
        self._pairs, self._times, self._at = _Growing(), _Growing(), _Growing()
        self._at.add(np.zeros(1, np.int64))
        self._held = 0

    def _describe(self, chunks: list[str]) -> range:
        if not len(self._memory):
            self._clear()
        first = len(self.texts)
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            self._add(chunks[at : at + CHUNKS_AT_ONCE])
        return range(first, len(self.texts))

    def _add(self, chunks: list[str]) -> None:
        known = self._vocabularies
        raw = [c.encode() for c in chunks]
        text, sizes = np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw))
        (a, n_a), (b, n_b) = known.encode(chunks, sizes)
        row_a, row_b = np.repeat(np.arange(len(chunks)), n_a), np.repeat(np.arange(len(chunks)), n_b)
        usable = np.ones(len(chunks), bool)
        for ids, rows, flat, at in ((a, row_a, known.a_text, known.a_at), (b, row_b, known.b_text, known.b_at)):
            same = np.bincount(rows, (at[1:] - at[:-1])[ids], len(chunks)) == sizes
            back = take_runs(flat, at, ids[same[rows]])[0]
            owner = np.repeat(np.arange(len(chunks)), sizes)
            fits = same[owner]
            same[owner[fits][back != text[fits]]] = False
            usable &= same
        a, row_a, b, row_b = a[usable[row_a]], row_a[usable[row_a]], b[usable[row_b]], row_b[usable[row_b]]
        ends_a, ends_b = (np.cumsum((at[1:] - at[:-1])[ids]) for ids, at in ((a, known.a_at), (b, known.b_at)))
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        row_of = row_a[np.searchsorted(of_a, np.arange(len(common)))]
        group, pair, times = linked_pairs(a, b, of_a, of_b, len(common))
        order = np.argsort(group, kind="stable")
        row, pair, times = row_of[group[order]], pair[order], times[order]
        count = lambda rows, weights=None: np.bincount(rows, weights, len(chunks)).astype(np.int64)
        self._numbers.add(np.stack((count(row_a), count(row_b), count(row_of), count(row, times), ~usable), axis=1))
        self._at.add(len(self._pairs.rows) + np.cumsum(count(row)))
        self._pairs.add(pair)
        self._times.add(times)
        # a group's tokens of the first side, then those of the second, each with what follows it
        last_a, last_b = (np.append(of[1:] != of[:-1], True)[: len(of)] for of in (of_a, of_b))
        shown = np.concatenate((a + known.shown_at[last_a.astype(int)], b + known.shown_at[2 + last_b.astype(int)]))
        order = np.argsort(np.concatenate((2 * of_a, 2 * of_b + 1)), kind="stable")
        parts = known.shown[shown[order]].tolist()
        ends = np.cumsum(count(row_a) + count(row_b)).tolist()
        self.texts.extend("".join(parts[x:y]) for x, y in zip([0, *ends], ends))
        self._held += sum(map(len, chunks))

    def of(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each chunk, which the attributes are indexed by."""
        if self._held > REMEMBERED_TEXT or len(self._memory) > REMEMBERED_CHUNKS:
            self._memory.forget()
        found = self._memory.of(codes, starts, ends, self._describe)
        self.numbers, self.pairs, self.times, self.at = (x.rows for x in (self._numbers, self._pairs, self._times, self._at))
        return found


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(values))


def aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's counts, its groups as text, and its different links with how often each
    occurs: ``regular`` ids linked with their twins, and ``pairs`` (first id << 32 | second)."""
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        vocabularies = _vocabularies(*shared.value)
        known = ChunkAlignments(vocabularies)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text", SLICE):
                texts = [" " + t if t else "" for t in batch.column("text")[rows].to_pylist()]
                codes, at = joined_codes(texts)
                new = np.zeros(len(codes), bool)
                new[1:] = (codes[1:] == 0x20) & (character_classes()[codes[:-1]] != SPACE)
                new[at[:-1][at[:-1] < len(codes)]] = True
                starts = np.flatnonzero(new)
                chunk = known.of(codes, starts, np.append(starts[1:], len(codes)))
                ends = np.searchsorted(starts, at)
                sums = np.concatenate((np.zeros((1, 5), np.int64), np.cumsum(known.numbers[chunk], axis=0)))
                numbers = sums[ends[1:]] - sums[ends[:-1]]
                usable = numbers[:, 4] == 0
                numbers[~usable] = 0
                shown = ["".join([known.texts[c] for c in chunk[a:b].tolist()])[:-1] if u else "" for a, b, u in zip(ends, ends[1:], usable)]
                row = np.repeat(np.arange(len(texts)), np.diff(ends))
                different, often = np.unique((row * len(known.texts) + chunk)[usable[row]], return_counts=True)
                row, chunk = np.divmod(different, max(1, len(known.texts)))
                pair, runs = take_runs(known.pairs, known.at, chunk)
                times = take_runs(known.times, known.at, chunk)[0] * np.repeat(often, np.diff(runs))
                codes, pair = np.unique(pair, return_inverse=True)
                key, which = np.unique(np.repeat(row, np.diff(runs)) * len(codes) + pair, return_inverse=True)
                times = np.bincount(which, times, len(key)).astype(np.int64)
                row, pair = np.divmod(key, max(1, len(codes)))
                pair = codes[pair]
                twin = vocabularies.twins[pair >> 32] == pair & 0xFFFFFFFF
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows],
                    **{name: numbers[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                    "groups": pa.array(shown, pa.large_string()).cast(pa.string()),
                    "regular": _lists(pair[twin] >> 32, row[twin], len(texts)), "regular_times": _lists(times[twin], row[twin], len(texts)),
                    "pairs": _lists(pair[~twin], row[~twin], len(texts)), "pair_times": _lists(times[~twin], row[~twin], len(texts)),
                })

    lists = ", ".join(f"{name} array<long>" for name in ("regular", "regular_times", "pairs", "pair_times"))
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, {lists}")


def _count_regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the partition each id is linked with its twin."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch.column("regular").flatten().to_numpy(), minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"a": ids, "docs": counts[ids]})


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: str, groups_as: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """One row per document: how its tokens in two vocabularies are linked.

    ``byte_level`` is the path of a byte-level tokenizer file, ``pieces`` that of a
    SentencePiece model; both are read where the job is started. Texts are encoded with a
    space in front and without special tokens.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose weight no
    other link of their first id exceeds), count_sum (the weights of all links) and groups,
    such as ``5,6|7;8|9,10``. ``groups_as`` may turn that text into something shorter before
    it is stored. Null and empty texts, and texts that either vocabulary does not give back
    byte for byte, have no tokens. Ids must be unique; other columns are ignored, and an empty
    table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "token-alignment")
    found = work.write(aligned(docs, byte_level, pieces).withColumn("groups", groups_as(F.col("groups"))), "links")
    regular = work.write(
        found.select("regular").mapInArrow(_count_regular, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs")), "regular"
    )
    counts = work.write(
        found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")), "pair-counts"
    )
    highest = work.write(
        counts.select(F.shiftright("pair", 32).alias("a"), "docs").unionByName(regular).groupBy("a").agg(F.max("docs").alias("highest")), "highest"
    )
    # one row per id of the first vocabulary
    about = regular.join(highest, "a").select("a", "docs", "highest").toArrow()
    size = max(about.column("a").to_pylist(), default=0) + 1
    weight, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    ids = about.column("a").to_numpy()
    weight[ids] = about.column("docs").to_numpy()
    best[ids] = about.column("docs").to_numpy() == about.column("highest").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((weight, best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, best = shared.value
        for batch in batches:
            lists = batch.column("regular")
            ids, times = lists.flatten().to_numpy(), batch.column("regular_times").flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(pa.compute.list_value_length(lists).to_numpy())))
            sums = [np.concatenate(([0], np.cumsum(times * of[ids])))[ends] for of in (weight, best)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "count_sum": np.diff(sums[0]), "n_best": np.diff(sums[1])})

    by_twins = found.select("doc_id", "regular", "regular_times").mapInArrow(weigh, "doc_id long, count_sum long, n_best long")
    weights = work.write(
        counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")),
        "weights",
    )
    listed = found.select("doc_id", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select("doc_id", F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
    by_pairs = join_counted(listed, weights, "pair").select(
        "doc_id", (F.col("times") * F.col("docs")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")
    )
    sums = by_pairs.unionByName(by_twins).groupBy("doc_id").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups").join(sums, "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )
