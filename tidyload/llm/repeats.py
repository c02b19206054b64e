"""Removing long passages that occur more than once, by suffix arrays.

A window is a string of ``length`` bytes. Which windows occur twice is decided exactly, but
only where it can be: the smallest hash of the 64-byte grams in a window is its anchor, equal
windows have equal anchors, and consecutive windows mostly share theirs.

1. Each document is cut into stretches of windows with one anchor. Anchors met once are done.
2. Equal stretches are counted; of each, one goes on, in shards of bounded size per anchor.
3. A shard sorts all suffixes of its stretches. Neighbours that share ``length`` bytes start
   with the same window.
4. Where an anchor has several shards, each lists its different windows in order, and the
   lists are searched for one another's entries, a range of hashes per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.llm.arrays import SubstringHashes, mix, spans, text_slices
from tidyload.llm.joins import join_counted, with_texts_left
from tidyload.llm.suffixes import _words, common_prefixes, suffix_array
from tidyload.sinks.folders import Workspace

GRAM = 64
SHARD = 256
#: shards of one anchor whose windows one task compares: the anchor's hashes are cut into so
#: many ranges that a task holds about as much as this many shards
COMPARED = 4
SORTED_BYTES = 1 << 19


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, start and number of windows of each stretch, its anchor and its content hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHashes(256)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                if len(data) < length:
                    continue
                hashes.load(data)
                grams = hashes.windows(GRAM)
                # hash and position in one number: the leftmost of equal hashes is the smallest
                places = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
                owner = (_lowest(places, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(owner)]
                window = np.flatnonzero(np.arange(len(owner)) + length <= offsets[row + 1])
                if not len(window):
                    continue
                new = np.ones(len(window), bool)
                new[1:] = (owner[window[1:]] != owner[window[:-1]]) | (row[window[1:]] != row[window[:-1]])
                start = window[new]
                count = np.diff(np.append(np.flatnonzero(new), len(window)))
                anchor, of = owner[start], row[start]
                content = mix(hashes.of(start, start + count - 1 + length) + mix((anchor - start).astype(np.uint64)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows].take(pa.array(of)), "start": start - offsets[of], "windows": count,
                    "anchor": grams[anchor].view(np.int64), "content": content.view(np.int64),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, windows long, anchor long, content long")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed with each text."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            wanted = batch.column("wanted")[rows]
            owner = np.repeat(np.arange(len(wanted)), pa.compute.list_value_length(wanted).to_numpy())
            flat = wanted.flatten()
            start = flat.field("start").to_numpy() + offsets[owner]
            end = start + flat.field("bytes").to_numpy()
            raw = data.tobytes()
            yield pa.RecordBatch.from_pydict({
                **{name: flat.field(name) for name in ("anchor", "shard", "content", "windows")},
                "passage": pa.array([raw[a:b] for a, b in zip(start, end)], pa.binary()),
            })


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of whole (anchor, shard) groups of about ``SORTED_BYTES``."""
    held, size, last = [], 0, None
    for batch in batches:
        anchors, shards = batch.column("anchor").to_numpy(), batch.column("shard").to_numpy()
        lengths = np.diff(np.frombuffer(batch.column("passage").buffers()[1], np.int32)[batch.column("passage").offset :][: len(batch) + 1])
        new = np.flatnonzero((anchors[1:] != anchors[:-1]) | (shards[1:] != shards[:-1])) + 1
        cuts = [0, *new, len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            key = (anchors[a], shards[a])
            if size >= SORTED_BYTES and key != last:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(a, b - a))
            size, last = size + int(lengths[a:b].sum()), key
    if held:
        yield pa.Table.from_batches(held)


def window_classes(passages: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows are equal: for all windows of the passages, passage by passage, the
    class number, and where each window starts in the joined text; and that text."""
    text = np.frombuffer(b"".join(passages), np.uint8)
    firsts = np.concatenate(([0], np.cumsum([len(p) for p in passages])))[:-1]
    total = np.concatenate(([0], np.cumsum(windows)))
    start = np.arange(total[-1]) + np.repeat(firsts - total[:-1], windows)
    words = _words(text)
    order = suffix_array(text, words)
    new = common_prefixes(text, words, order)[order] < length
    number = np.empty(len(text), np.int64)
    number[order] = np.cumsum(new)
    return np.unique(number[start], return_inverse=True)[1], start, text


def _runs(repeated: np.ndarray, windows: np.ndarray) -> pa.Array:
    """Per passage, where runs of repeated windows start and end, as a flat list."""
    ends = np.cumsum(windows)
    out = []
    for a, b in zip(ends - windows, ends):
        first, last = spans(repeated[a:b])
        out.append(np.stack((first, last), axis=1).ravel())
    return pa.array(out, pa.list_(pa.int64()))


def merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that touch or overlap as one; they come sorted, one list per document."""
    for batch in batches:
        lists = batch.column("spans")
        flat = lists.flatten()
        first, end = flat.field("first").to_numpy(), flat.field("end").to_numpy()
        row = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
        apart = row * (1 << 40)  # documents never touch
        reach = np.maximum.accumulate(end + apart)
        new = np.ones(len(first), bool)
        new[1:] = first[1:] + apart[1:] > reach[:-1]
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(first)) - 1
        merged = pa.StructArray.from_arrays([pa.array(first[at]), pa.array((reach - apart)[last])], ["first", "end"])
        offsets = np.searchsorted(row[at], np.arange(len(lists) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, merged)], ["doc_id", "spans"])


def repeated_spans(docs: DataFrame, length: int, work: Workspace) -> DataFrame:
    """doc_id and spans (first byte, byte after the last) of all repeated windows."""
    found = work.write(stretches(docs, length), "stretches")
    met_again = work.write(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "met-again")
    shared = work.write(found.join(met_again, "anchor"), "shared")
    work.drop("stretches", "met-again")
    kinds = work.write(
        shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("one")),
        "kinds",
    )
    sizes = work.write(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "sizes")
    shards = F.ceil(F.col("kinds") / SHARD)
    listed = kinds.join(sizes, "anchor").select(
        "one.doc_id", F.struct(
            "one.start", (F.col("one.windows") + length - 1).alias("bytes"), "anchor",
            F.when(shards > 1, F.pmod("content", shards)).otherwise(-1).cast("int").alias("shard"), "content", "one.windows",
        ).alias("stretch"),
    )
    wanted = work.write(listed.groupBy("doc_id").agg(F.collect_list("stretch").alias("wanted")), "wanted")
    holders = join_counted(docs.select("doc_id", "text"), wanted.select("doc_id"), "doc_id", "left_semi")
    fetched = holders.join(wanted, "doc_id").mapInArrow(_fetch, "anchor long, shard int, content long, windows long, passage binary")
    passages = work.write(fetched, "passages")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            windows = table.column("windows").to_numpy()
            kind, start, text = window_classes(table.column("passage").to_pylist(), windows, length)
            shard = table.column("shard").to_numpy()
            once, first = np.unique(kind, return_index=True)
            hashes = SubstringHashes(256)
            hashes.load(text)
            row = np.repeat(np.arange(len(windows)), windows)
            listed = first[shard[row[first]] >= 0]  # one of each window in anchors with several shards
            value = np.zeros(len(kind), np.int64)
            value[listed] = hashes.of(start[listed], start[listed] + length).view(np.int64)
            anchors = table.column("anchor").to_numpy()
            group = np.concatenate(([0], np.cumsum((anchors[1:] != anchors[:-1]) | (shard[1:] != shard[:-1]))))
            lists = [np.zeros(0, np.int64)] * len(windows)  # a group's first row lists its windows
            of = group[row[listed]]
            for number in np.unique(of):
                lists[np.searchsorted(group, number)] = np.sort(value[listed[of == number]])
            yield pa.RecordBatch.from_pydict({
                "anchor": table.column("anchor").combine_chunks(), "content": table.column("content").combine_chunks(),
                "shard": table.column("shard").combine_chunks(),
                "runs": _runs(np.bincount(kind)[kind] > 1, windows),
                "listed": pa.array(lists, pa.list_(pa.int64())),
            })

    by_group = lambda rows: rows.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    schema = "anchor long, content long, shard int, runs array<long>, listed array<long>"
    within = work.write(by_group(passages).mapInArrow(sort, schema), "within-shards")
    across = _across_shards(passages, within, sizes.select("anchor", F.ceil(shards / COMPARED).cast("int").alias("parts")), length, work)
    whole = kinds.where("copies > 1").select("anchor", "content", F.array(F.lit(0).cast("long"), F.col("one.windows")).alias("runs"))
    runs = work.write(within.select("anchor", "content", "runs").unionByName(across).unionByName(whole).where(F.size("runs") > 0), "runs")
    pairs = F.explode(F.expr("transform(sequence(0, size(runs) div 2 - 1), i -> struct(runs[2 * i] as a, runs[2 * i + 1] as b))"))
    placed = shared.join(runs.select("content", pairs.alias("run")), "content")
    span = F.struct((F.col("start") + F.col("run.a")).alias("first"), (F.col("start") + F.col("run.b") + length - 1).alias("end"))
    spans_of = placed.select("doc_id", span.alias("span")).groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    out = work.write(spans_of.mapInArrow(merged_spans, "doc_id long, spans array<struct<first: long, end: long>>"), "spans")
    work.drop("shared", "kinds", "sizes", "wanted", "passages", "within-shards", "runs", "window-lists", "hits")
    return out


def _across_shards(passages: DataFrame, within: DataFrame, parts: DataFrame, length: int, work: Workspace) -> DataFrame:
    """Runs of windows that another shard of the same anchor has too; ``parts`` tells into
    how many ranges of hashes the windows of each anchor are cut."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, number, listed in zip(batch.column("anchor").to_pylist(), batch.column("parts").to_pylist(), batch.column("listed")):
                bounds = np.linspace(-(2.0**63), 2.0**63, number + 1)[1:-1].astype(np.int64)
                ranges = np.split(values := listed.values.to_numpy(), np.searchsorted(values, bounds))
                yield pa.RecordBatch.from_pydict({
                    "anchor": np.full(number, anchor), "part": np.arange(number), "ordered": pa.array(ranges, pa.list_(pa.int64())),
                })

    listed = within.where("size(listed) > 0").select("anchor", "listed").join(parts, "anchor")
    lists = work.write(listed.mapInArrow(divide, "anchor long, part long, ordered array<long>"), "window-lists")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for anchor, part, ordered in zip(batch.column("anchor").to_pylist(), batch.column("part").to_pylist(), batch.column("ordered")):
                if held and (anchor, part) not in held:
                    yield from found(held)
                    held = {}
                held.setdefault((anchor, part), []).append(ordered.values.to_numpy())
        yield from found(held)

    def found(held: dict[tuple[int, int], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (anchor, _), lists in held.items():
            # each list is free of repeats, so what is found again comes from another shard
            lists = [values for values in lists if len(values)]
            merged, hits = lists[0] if lists else np.zeros(0, np.int64), np.zeros(0, np.int64)
            for values in lists[1:]:
                at = np.searchsorted(merged, values)
                known = merged[np.minimum(at, len(merged) - 1)] == values
                hits = np.append(hits, values[known])
                merged = np.insert(merged, at[~known], values[~known])
            if len(hits):
                yield pa.RecordBatch.from_pydict({"anchor": [anchor], "hits": pa.array([np.unique(hits)], pa.list_(pa.int64()))})

    ordered = lists.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    hits = work.write(ordered.mapInArrow(search, "anchor long, hits array<long>"), "hits")
    per_anchor = hits.groupBy("anchor").agg(F.flatten(F.collect_list("hits")).alias("hits"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHashes(256)
        for batch in batches:
            runs = []
            for passage, wanted in zip(batch.column("passage"), batch.column("hits")):
                hashes.load(np.frombuffer(passage.as_buffer(), np.uint8))
                first, last = spans(np.isin(hashes.windows(length).view(np.int64), wanted.values.to_numpy()))
                runs.append(np.stack((first, last), axis=1).ravel())
            yield pa.RecordBatch.from_pydict({
                "anchor": batch.column("anchor"), "content": batch.column("content"), "runs": pa.array(runs, pa.list_(pa.int64())),
            })

    sharded = passages.where("shard >= 0").join(per_anchor, "anchor").select("anchor", "content", "passage", "hits")
    return sharded.mapInArrow(mark, "anchor long, content long, runs array<long>")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes left.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere
    else in any document, itself included; strings never cross documents, overlaps count,
    and what is removed does not change what counts as repeated. Null texts count as empty,
    shorter texts stay whole, other columns are ignored. The bytes left of a text may begin
    or end inside a character.
    """
    work = Workspace(docs.sparkSession, "repeats")
    spans_of = repeated_spans(docs, length, work)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                change = np.zeros(len(data) + 1, np.int64)
                listed = batch.column("spans")[rows].fill_null([])
                owner = np.repeat(offsets[:-1], pa.compute.list_value_length(listed).to_numpy())
                flat = listed.flatten()
                np.add.at(change, flat.field("first").to_numpy() + owner, 1)
                np.add.at(change, flat.field("end").to_numpy() + owner, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept, runs = [], []
                for a, b in zip(offsets, offsets[1:]):
                    kept.append(data[a:b][~gone[a:b]].tobytes())
                    runs.append(len(spans(gone[a:b])[0]))
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows], "n_bytes": sizes,
                    "n_removed": sizes - np.array([len(k) for k in kept], np.int64), "n_spans": np.array(runs, np.int64),
                    "kept": pa.array(kept, pa.binary()),
                })

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return join_counted(docs.select("doc_id", "text"), spans_of, "doc_id", "left", "size(spans)").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts (and n_chars, if there, counted
    anew); characters cut in half are dropped."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [k.decode("utf-8", "ignore") for k in batch.column("kept").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "_left": pa.array(left, pa.string())})

    changed = remove_repeats(docs, length).where("n_removed > 0")
    left = changed.select("doc_id", "kept").mapInArrow(decode, "doc_id long, _left string")
    return with_texts_left(docs, left)
