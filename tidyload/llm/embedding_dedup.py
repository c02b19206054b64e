"""Near-duplicate embeddings by random-hyperplane hashing, confirmed by exact cosine.

Each table hashes a vector to the signs of its products with random directions. Two vectors
meet in a table if all signs agree; enough tables make it all but certain that a pair at
the threshold meets somewhere, and it counts only in the first table where it does.

Only ids and signs go into the tables. Pairs that meet there are judged by their signs in all
tables first; vectors follow only to where a likely partner waits for them, and are compared
there in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.llm.cells import CELL, compare, deal_to_cells, meets, stars, whole_cells
from tidyload.llm.components import connected_components
from tidyload.sinks.folders import Workspace

#: chance to miss a pair that lies exactly at the threshold, in the tables and again by its signs
MISSED = 1e-6
SEED = 20240229


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """(signs per table, tables): more signs for more vectors, so that a table's buckets
    stay small, and as many tables as ``MISSED`` then asks for."""
    signs = min(24, max(10, math.ceil(math.log2(max(vectors, 1) / 32))))
    agree = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - agree))


def differing_signs(signs: int, threshold: float) -> int:
    """How many of ``signs`` signs may differ between vectors at the threshold: the Chernoff
    bound on the chance of more is ``MISSED``."""
    chance = math.acos(threshold) / math.pi
    for differing in range(math.ceil(signs * chance) + 1, signs):
        share = differing / signs
        spread = share * math.log(share / chance) + (1 - share) * math.log((1 - share) / (1 - chance)) if chance else math.inf
        if signs * spread >= -math.log(MISSED):
            return differing
    return signs


def signed(vectors: DataFrame, signs: int, tables: int) -> DataFrame:
    """Each vector once: label, size, vec_id, copies, codes (its signs, four bytes per table)
    and unit, the vector as packed doubles of length one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column("embedding")
            lengths = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
            for size in np.unique(lengths).tolist():
                rows = pa.array(np.flatnonzero(lengths == size))
                part = batch.take(rows)
                x = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
                x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of tiny or huge components stay in range
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                if size not in planes:
                    planes[size] = np.random.default_rng(SEED + size).standard_normal((size, signs * tables))
                bits = (x @ planes[size] > 0).reshape(len(x), tables, signs)
                codes = (bits << np.arange(signs)).sum(axis=2).astype(np.uint32)
                packed, units = (pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (codes, x))
                yield pa.RecordBatch.from_pydict({
                    "label": part.column("label"), "size": np.full(len(x), size), "vec_id": part.column("vec_id"),
                    "copies": part.column("copies"), "codes": packed, "unit": units,
                })

    schema = "label long, size long, vec_id long, copies long, codes binary, unit binary"
    return vectors.select(F.col("label").cast("long").alias("label"), "vec_id", "copies", "embedding").mapInArrow(run, schema)


def buckets(coded: DataFrame, tables: int) -> DataFrame:
    """The ids and signs of ``signed`` vectors once per table: bucket, table, label, vec_id, codes."""
    dealt = coded.select("label", "size", "vec_id", "codes", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"))
    code = F.substring("codes", F.col("table") * 4 + 1, F.lit(4))
    return dealt.select(F.xxhash64("label", "size", "table", code).alias("bucket"), "table", "label", "vec_id", "codes")


def _codes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint32).reshape(rows.num_rows, -1)


def _meet_first(differ: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which pairs, by the signs that ``differ`` in each table, agree in ``table`` and in none before."""
    same = differ == 0
    return same[np.arange(len(same)), table] & (same.argmax(axis=1) == table)


def _likely(differing: int):
    """Keep the rows that have a partner in their cell with at most ``differing`` other signs.

    Most cells hold a few rows, so all cells of a batch are searched together: each row is
    compared with the next one of its cell, then with the one after it, and so on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            codes = _codes(rows)
            label, table, block = (rows.column(c).to_numpy() for c in ("label", "table", "block"))
            cell = np.column_stack([rows.column(c).to_numpy() for c in CELL])
            last = np.append(np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)), len(cell) - 1)
            end = np.repeat(last, np.diff(last, prepend=-1))
            one_block = cell[:, 1] == cell[:, 2]
            kept = np.zeros(len(cell), bool)
            a, distance = np.arange(len(cell)), 1
            while len(a := a[a + distance <= end[a]]):
                b = a + distance
                met = (one_block[a] | (block[a] != block[b])) & (label[a] == label[b]) & (table[a] == table[b])
                x, y = a[met], b[met]
                differ = codes[x] ^ codes[y]
                near = (np.bitwise_count(differ).sum(axis=1) <= differing) & _meet_first(differ, table[x])
                kept[x[near]] = kept[y[near]] = True
                distance += 1
            yield from rows.filter(pa.array(kept)).to_batches()

    return run


def _linked(threshold: float):
    def links(cell: pa.Table) -> pa.RecordBatch:
        ids, copies, label, table = (cell.column(c).to_numpy() for c in ("vec_id", "copies", "label", "table"))
        codes = _codes(cell)
        units = [u.as_buffer() for u in cell.column("unit")]
        linked = np.zeros((len(ids), len(ids)), bool)
        for size in {u.size for u in units}:
            rows = np.flatnonzero([u.size == size for u in units])
            x = np.stack([np.frombuffer(units[i]) for i in rows])
            linked[np.ix_(rows, rows)] = x @ x.T >= threshold
        a, b = np.nonzero(linked & meets(cell) & (label[:, None] == label[None, :]) & (table[:, None] == table[None, :]))
        first = _meet_first(codes[a] ^ codes[b], table[a])
        a, b = a[first], b[first]
        counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked[:] = False
        linked[a, b] = True
        star, centre = stars(linked, ids)
        counted = np.flatnonzero(counts)
        return pa.RecordBatch.from_pydict({
            "a": np.concatenate((star, ids[counted])), "b": np.concatenate((centre, ids[counted])),
            "links": np.concatenate((np.zeros(len(star)), counts[counted])).astype(np.int64),
        })

    return links


def embedding_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of one label are linked when their cosine is at least ``threshold``; n_links
    counts the vectors linked directly, component_id is the smallest id that links reach.
    Vectors that are null, empty, zero or hold null or non-finite components, and those
    without a label, are linked with nothing. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "embedding-dedup")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = F.when(usable, F.xxhash64("label", "embedding"))
    named = work.write(vectors.select("vec_id", "label", "embedding", same.alias("hash")), "vectors")
    known = named.where("hash is not null")
    classes = work.write(
        known.groupBy("hash", "label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "classes"
    )
    signs, tables = table_plan(classes.count(), threshold)
    coded = work.write(signed(classes.withColumnRenamed("class_id", "vec_id"), signs, tables), "signed")
    cells = deal_to_cells(buckets(coded, tables), "bucket", "vec_id", work, "cells")
    likely = work.write(cells.mapInArrow(_likely(differing_signs(signs * tables, threshold)), cells.schema), "likely")
    fetched = likely.join(coded.select("vec_id", "copies", "unit"), "vec_id").repartition(*CELL).sortWithinPartitions(*CELL)
    found = work.write(compare(fetched, _linked(threshold), "a long, b long, links long"), "found")
    work.drop("signed", "likely")
    components = connected_components(found.select("a", "b"), work, "links").withColumnRenamed("node", "class_id")
    counts = found.where("links > 0").groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    about = work.write(
        classes.join(counts, "class_id", "left").join(components, "class_id", "left").select(
            "hash", "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        ),
        "about",
    )
    component = F.coalesce("component_id", "vec_id")
    return named.join(about, ["hash", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
