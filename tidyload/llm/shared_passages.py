"""Removing passages of many words that an earlier document has too, by recompression.

Recompression rewrites a text in rounds. A round first names each run of one symbol, then
each pair of neighbours of which the first falls in the round's left half of all symbols and
the second in its right half. Names are hashes of what they stand for, so they are the same
all over the corpus without being exchanged, and equal passages get equal symbols everywhere
but near their ends. For each window of ``width`` words the rounds follow how much of it is
named alike whatever stands around it. The lowest pair of neighbours in this part after the
last round is the window's key (where less is left, a symbol of an earlier round). Equal
windows have equal keys, and windows close to one another mostly share theirs.

1. Each document is cut into stretches of windows with one key. Keys met once are done.
2. Equal stretches are one kind. A kind's first document keeps it unless single windows of it
   stand in an even earlier one; all later documents lose it whole.
3. Where a key has several kinds, the windows of their first documents are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.llm.arrays import SubstringHashes, mix, text_slices, word_bounds
from tidyload.llm.joins import join_counted, with_texts_left
from tidyload.llm.repeats import merged_spans
from tidyload.sinks.folders import Workspace

#: after so many rounds a symbol stands for three words on average
ROUNDS = 4
#: bytes of text worked on at once
SLICE = 1 << 19
_RUN, _PAIR, _SIDE = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA5CB9243F0AEF19D, 0xC2B2AE3D27D4EB4F))


class _Level:
    """The symbols of a slice of texts after some rounds, and each window's certain part.

    ``low`` and ``high`` bound the symbols of each window whose names do not depend on what
    stands before or after the window.
    """

    def __init__(self, symbols: np.ndarray, first_of_text: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.symbols, self.first, self.low, self.high = symbols, first_of_text, low, high

    def _joined(self, to_next: np.ndarray, names: np.ndarray, low_lost: np.ndarray, high_lost: np.ndarray) -> None:
        """Join symbols with the next one where ``to_next``; the groups get ``names``, given
        for the first symbol of each. A window that lost its first or last symbol gives it up."""
        begins = np.concatenate(([True], ~to_next))
        group = np.cumsum(begins) - 1
        last = group[self.high - 1]
        self.low = group[self.low] + low_lost
        self.high = last + 1 - high_lost
        begins = np.flatnonzero(begins)
        self.symbols, self.first = names[begins], self.first[begins]

    def name_runs(self) -> None:
        same = (self.symbols[1:] == self.symbols[:-1]) & ~self.first[1:]
        names = self.symbols.copy()
        starts = np.flatnonzero(same & ~np.concatenate(([False], same[:-1])))
        names[starts] = mix(names[starts] ^ _RUN)
        # a symbol at an edge may continue outside, unless it already has a twin inside
        several = self.high - self.low > 1
        same = np.append(same, False)
        self._joined(same[:-1], names, ~(several & same[self.low]), ~(several & same[self.high - 2]))

    def name_pairs(self, turn: int) -> None:
        left = mix(self.symbols ^ _SIDE * np.uint64([turn + 1])) >> np.uint64(63) == 1
        pair = left[:-1] & ~left[1:] & ~self.first[1:]
        names = self.symbols.copy()
        at = np.flatnonzero(pair)
        names[at] = mix(mix(names[at] + _PAIR) + names[at + 1])
        self._joined(pair, names, ~left[self.low], left[self.high - 1])


def window_keys(symbols: np.ndarray, first_of_text: np.ndarray, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``width`` words that start at ``windows``: the key of each, and a number
    that tells neighbouring windows apart which have their key from different places."""
    level = _Level(symbols, first_of_text, windows, windows + width)
    keys, places = np.zeros(len(windows), np.uint64), np.zeros(len(windows), np.int64)
    left = np.arange(len(windows))
    for turn in range(ROUNDS):
        for step in (level.name_runs, lambda: level.name_pairs(turn)):
            before = level.symbols, level.low
            step()
            done = level.low >= level.high
            if done.any():
                gone = left[done]
                keys[gone] = mix(before[0][before[1][done]] + np.uint64(turn))
                places[gone] = before[1][done] * (2 * ROUNDS + 1) + 2 * turn + (step != level.name_runs)
                left, level.low, level.high = left[~done], level.low[~done], level.high[~done]
            if not len(left):
                return keys, places
    joined = level.symbols.copy()
    joined[:-1] = mix(joined[:-1] + _PAIR * joined[1:])
    last = np.maximum(level.high - 1, level.low + 1)
    at = lowest_between(joined, level.low, last)
    keys[left], places[left] = joined[at], at * (2 * ROUNDS + 1) + 2 * ROUNDS
    one = level.high - level.low == 1  # its neighbour is outside
    keys[left[one]] = mix(level.symbols[level.low[one]] + np.uint64(ROUNDS))
    return keys, places


def lowest_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the smallest value from ``low`` up to before ``high`` stands, for each pair; of
    values alike in their upper half, the first."""
    upper = np.uint64(0xFFFFFFFF00000000)
    table = [(values & upper) | np.arange(len(values), dtype=np.uint64)]
    reach = np.frexp(high - low)[1] - 1  # of the powers of two, the last that fits
    for power in range(int(reach.max(initial=0))):
        below = table[-1]
        table.append(np.minimum(below, np.append(below[1 << power :], below[-1:].repeat(1 << power))[: len(below)]))
    out = np.empty(len(low), np.int64)
    for power, lowest in enumerate(table):
        which = np.flatnonzero(reach == power)
        found = np.minimum(lowest[low[which]], lowest[high[which] - (1 << power)])
        out[which] = (found & ~upper).astype(np.int64)
    return out


class _Words:
    """The words of a slice of texts as 64-bit symbols, and hashes of runs of words."""

    def __init__(self) -> None:
        self._letters, self._runs = SubstringHashes(256), SubstringHashes(0)

    def load(self, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends = word_bounds(data, offsets)
        self._letters.load(data)
        self.symbols = self._letters.of(starts, ends)
        self.at = np.searchsorted(starts, offsets)  # each text's words
        self._runs.load(self.symbols)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._runs.of(starts, ends).view(np.int64)


def stretches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, start and number of windows of each stretch, its key and its content hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE):
                words.load(data, offsets)
                at, total = words.at, len(words.symbols)
                row = np.repeat(np.arange(len(at) - 1), np.diff(at))
                windows = np.flatnonzero(np.arange(total) + width <= at[row + 1])
                if not len(windows):
                    continue
                first = np.zeros(total + 1, bool)
                first[at] = True
                keys, places = window_keys(words.symbols, first[:-1], windows, width)
                new = np.ones(len(windows), bool)
                new[1:] = (places[1:] != places[:-1]) | (windows[1:] != windows[:-1] + 1)
                begins = np.flatnonzero(new)
                start, count = windows[begins], np.diff(np.append(begins, len(windows)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows].take(pa.array(row[start])), "start": pa.array(start - at[row[start]], pa.int32()), "windows": pa.array(count, pa.int32()),
                    "key": keys[begins].view(np.int64), "content": words.of(start, start + count - 1 + width),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, windows int, key long, content long")


def shared_spans(docs: DataFrame, width: int, work: Workspace) -> DataFrame:
    """doc_id and spans (first word, word after the last) of all windows that start in an
    earlier document too; spans of a document neither overlap nor touch."""
    found = work.write(stretches(docs, width), "stretches")
    met_again = work.write(
        found.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("key"), "met-again"
    )
    shared = work.write(join_counted(found, met_again, "key"), "shared")
    work.drop("stretches", "met-again")
    kinds = work.write(shared.groupBy("key", "content").agg(F.min("doc_id").alias("first_doc")), "kinds")
    several = work.write(kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key"), "several")
    placed = work.write(shared.join(kinds, ["key", "content"]).select("doc_id", "start", "windows", "key", "first_doc"), "placed")
    work.drop("shared", "kinds")
    span = lambda windows: F.struct(
        F.col("start").cast("long").alias("first"), (F.col("start") + windows + width - 1).cast("long").alias("end")
    ).alias("span")
    later = placed.where("doc_id > first_doc").select("doc_id", span(F.col("windows")))
    wanted = work.write(
        join_counted(placed.where("doc_id = first_doc"), several, "key", "left_semi")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("wanted")),
        "wanted",
    )

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE):
                words.load(data, offsets)
                listed = batch.column("wanted")[rows]
                row = np.repeat(np.arange(len(listed)), pa.compute.list_value_length(listed).to_numpy())
                flat = listed.flatten()
                count = flat.field("windows").to_numpy()
                owner = np.repeat(row, count)
                start = np.arange(len(owner)) + np.repeat(flat.field("start").to_numpy() - (np.cumsum(count) - count), count)
                at = start + words.at[owner]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows].take(pa.array(owner)), "start": pa.array(start, pa.int32()),
                    "window": words.of(at, at + width),
                })

    asked = join_counted(docs.select("doc_id", "text"), wanted, "doc_id", "inner", "size(wanted)")
    windows = work.write(asked.mapInArrow(single, "doc_id long, start int, window long"), "windows")
    firsts = work.write(
        windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("most"))
        .where("first_doc < most").select("window", "first_doc"),
        "firsts",
    )
    early = join_counted(windows, firsts, "window").where("doc_id > first_doc").select("doc_id", span(F.lit(1)))
    listed = later.unionByName(early).groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    out = work.write(listed.mapInArrow(merged_spans, "doc_id long, spans array<struct<first: long, end: long>>"), "spans")
    work.drop("placed", "several", "wanted", "windows", "firsts")
    return out


def remove_shared_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words left.

    Words are runs of anything but ASCII white space, taken unchanged. Every word goes that
    lies in a window of ``width`` words which also starts in a document with a smaller id;
    what is removed does not change what counts as shared, and repeats inside one document
    stay. ``kept`` is UTF-8 with one space between words. Null and empty texts have no words,
    shorter texts stay whole, and an empty table gives an empty result. Ids must be unique;
    other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "shared-passages")
    spans = shared_spans(docs, width, work)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE):
                starts, ends = word_bounds(data, offsets)
                at = np.searchsorted(starts, offsets)
                listed = batch.column("spans")[rows].fill_null([])
                owner = np.repeat(at[:-1], pa.compute.list_value_length(listed).to_numpy())
                flat = listed.flatten()
                change = np.bincount(flat.field("first").to_numpy() + owner, minlength=len(starts) + 1)
                change -= np.bincount(flat.field("end").to_numpy() + owner, minlength=len(starts) + 1)
                stays = np.cumsum(change)[:-1] == 0
                shown = np.zeros(len(data) + 1, np.int8)
                shown[starts[stays]] += 1
                shown[ends[stays]] -= 1
                mask = np.cumsum(shown[:-1], dtype=np.int8) > 0
                text = np.where(mask, data, np.uint8(0x20))
                # with each word but a text's first goes the white space before it, as one space
                of = np.repeat(np.arange(len(at) - 1), np.diff(at))[stays]
                mask[starts[stays][1:][of[1:] == of[:-1]] - 1] = True
                kept = [text[a:b][mask[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
                words = np.diff(at)
                left = np.diff(np.concatenate(([0], np.cumsum(stays)))[at])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows], "n_words": words, "n_removed": words - left, "kept": pa.array(kept, pa.binary()),
                })

    with_spans = join_counted(docs.select("doc_id", "text"), spans, "doc_id", "left", "size(spans)")
    return with_spans.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")


def without_shared_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` without the passages that documents with smaller ids have too. Texts that lose
    one have single spaces between their words; n_chars, if there, is counted anew."""
    changed = remove_shared_passages(docs, width).where("n_removed > 0")
    return with_texts_left(docs, changed.select("doc_id", F.col("kept").cast("string").alias("_left")))
