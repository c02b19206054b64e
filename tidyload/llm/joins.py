"""Joins that choose their form by a counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.sinks.folders import Workspace

#: rows of a few numbers each that every executor can hold in memory
BROADCAST_ROWS = 2_000_000


def join_counted(rows: DataFrame, few: DataFrame, on: str, how: str = "inner", entries: str = "1") -> DataFrame:
    """Join wide ``rows`` with narrow rows that have been written already.

    ``few`` is counted: up to ``BROADCAST_ROWS`` rows go to every executor and the wide
    rows stay where they are; beyond, both sides are shuffled. ``entries`` is SQL for what
    a row counts as, where it holds an array.
    """
    size = few.agg(F.sum(F.expr(entries))).first()[0] or 0
    return rows.join(F.broadcast(few) if size <= BROADCAST_ROWS else few, on, how)


def without_rows(rows: DataFrame, dropped: DataFrame, on: str) -> DataFrame:
    """``rows`` whose key is not in ``dropped``, in their own columns."""
    keys = Workspace(rows.sparkSession, "dropped").write(dropped.select(on), "keys")
    return join_counted(rows, keys, on, "left_anti").select(rows.columns)


def with_texts_left(docs: DataFrame, left: DataFrame) -> DataFrame:
    """``docs`` with the texts ``_left`` for the ids in ``left`` (and n_chars, if there, counted anew)."""
    text = F.coalesce("_left", "text")
    out = docs.join(left, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
