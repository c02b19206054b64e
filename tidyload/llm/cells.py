"""Comparing all members of a group without ever holding the group in one task.

A group of rows is cut into blocks, and each pair of blocks is a cell of its own: a row
goes to one cell per block of its group, and two rows meet in exactly one cell. Cells have
at most a few thousand rows whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.sinks.folders import Workspace

CELL = ("cell_group", "cell_row", "cell_column")


def _block_count(members: Column, rows: int) -> Column:
    """Up to 24 blocks of ``rows`` rows, then blocks grow to 1024 rows, then their number grows."""
    return F.greatest(F.least(F.ceil(members / rows), F.lit(24)), F.ceil(members / 1024)).cast("int")


def deal_to_cells(
    rows: DataFrame, group: str, key: str, work: Workspace, name: str, settled: Column | None = None, all_open: bool = True,
    block_rows: int = 96,
) -> DataFrame:
    """``rows`` once per cell, with the cell (three columns), the row's ``block`` in its
    group, sorted so that a cell's rows follow one another in one partition.

    Groups of one row are left out. Rows that are ``settled`` need not meet one another: they
    have blocks of their own, which meet only those of the others, and groups without others
    are left out too. Without ``all_open`` the others meet settled rows only.
    """
    rows = rows.withColumn("_settled", F.lit(False) if settled is None else settled)
    sizes = rows.groupBy(group).agg(F.count_if(~F.col("_settled")).alias("open"), F.count_if("_settled").alias("closed"))
    sizes = work.write(sizes.where("open > 0 and open + closed > 1"), f"{name}-sizes")
    counted = {"blocks": _block_count(F.col("open"), block_rows), "closed_blocks": _block_count(F.col("closed"), block_rows)}
    placed = rows.join(sizes, group).withColumns(counted)
    nth = lambda blocks: F.pmod(F.xxhash64(key), F.greatest(F.lit(1), blocks)).cast("int")
    placed = placed.withColumn("block", F.when(F.col("_settled"), F.col("blocks") + nth(F.col("closed_blocks"))).otherwise(nth(F.col("blocks"))))
    if not all_open:
        placed = placed.where("closed > 0")
    first = F.when(F.col("_settled") | F.lit(all_open), F.lit(0)).otherwise(F.col("blocks"))
    end = F.when(F.col("_settled"), F.col("blocks")).otherwise(F.col("blocks") + F.col("closed_blocks"))
    other = F.explode(F.sequence(first, end - 1)).alias("other")
    dealt = placed.select(F.col(group).alias(CELL[0]), *[c for c in rows.columns if c not in (group, "_settled")], "block", other)
    dealt = dealt.withColumn(CELL[1], F.least("block", "other")).withColumn(CELL[2], F.greatest("block", "other")).drop("other")
    return dealt.repartition(*CELL).sortWithinPartitions(*CELL)


def each_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after another, joined where a cell spans several batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in CELL])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and tuple(keys[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(keys[start])
    if held:
        yield pa.Table.from_batches(held)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all cells, many cells at a time, none of them torn apart."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_tables([*held, pa.Table.from_batches([batch])])
            keys = np.column_stack([rows.column(c).to_numpy() for c in CELL])
            others = np.flatnonzero((keys != keys[-1]).any(axis=1))
            start = others[-1] + 1 if len(others) else 0
            if start:
                yield rows.slice(0, start)
            held = [rows.slice(start)]
    yield from held


def meets(cell: pa.Table) -> np.ndarray:
    """Which pairs of a cell's rows belong to it: i < j, and of different blocks unless the
    cell stands for one block."""
    block = cell.column("block").to_numpy()
    pairs = np.triu(np.ones((len(block), len(block)), bool), 1)
    if cell.column(CELL[1])[0] != cell.column(CELL[2])[0]:
        pairs &= block[:, None] != block[None, :]
    return pairs


def stars(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each row to the smallest id that it reaches by the True pairs (a square)."""
    linked = linked | linked.T
    rows, columns = np.nonzero(linked)
    label = ids.copy()
    while True:
        lower = label.copy()
        np.minimum.at(lower, rows, label[columns])
        if (lower == label).all():
            away = label != ids
            return ids[away], label[away]
        label = lower


def compare(cells: DataFrame, function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``function`` on every cell of ``deal_to_cells`` and gather its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(function, each_cell(batches))

    return cells.mapInArrow(run, schema)
