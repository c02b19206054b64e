"""CSV snapshots and stored-table publishing on small made-up tables."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import uuid

import pytest

from tidyload.plans import appointments as appt
from tidyload.sinks.csv import read_csv_lines, write_csv_snapshot

APPT_SCHEMA = "booking_id bigint, patient_id bigint, doctor_id int, booking_date date, status string"
DOC_SCHEMA = "doctor_id int, name string, specialty string"


def test_csv_snapshot_round_trip(spark, scratch):
    rows = [(i, f" Dr. {i}, \"x\"\nñ " if i % 3 == 0 else f"Dr {i}", "" if i % 5 == 0 else "Spec") for i in range(1, 60)]
    df = spark.createDataFrame(rows, DOC_SCHEMA).repartition(4)
    path = f"{scratch}/doctors"
    write_csv_snapshot(spark.createDataFrame([(0, "old", "old")], DOC_SCHEMA), path, ["doctor_id"])
    write_csv_snapshot(df, path, ["doctor_id"])
    lines = read_csv_lines(spark, path, ["doctor_id", "name", "specialty"]).orderBy("line").collect()
    assert [r["line"] for r in lines] == list(range(1, 60))
    assert [(int(r["doctor_id"]), r["name"]) for r in lines] == [(i, n) for i, n, _ in rows]
    # the files themselves read back with a plain CSV reader, part by part
    parsed = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["doctor_id", "name", "specialty"]
            parsed.extend(reader)
    assert [(int(a), b, c) for a, b, c in parsed] == rows


def test_lines_are_numbered_without_sorting_them_again(spark, scratch):
    path = f"{scratch}/numbers"
    write_csv_snapshot(spark.range(100).repartition(5), path, ["id"])
    lines = read_csv_lines(spark, path, ["id"])
    assert "rangepartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    layout = spark.read.parquet(*lines.inputFiles())
    assert "_file" in layout.columns and "_mid" not in layout.columns
    assert {(r["line"], int(r["id"])) for r in lines.collect()} == {(i + 1, i) for i in range(100)}


def _tables(spark):
    doctors = spark.createDataFrame([(7, "A", None), (8, "B", "x")], DOC_SCHEMA)
    appts = spark.createDataFrame(
        [(1, 34, 7, dt.date(2025, 10, 21), "confirmed"), (2, 35, 8, dt.date(2025, 10, 22), "cancelled")], APPT_SCHEMA
    )
    return doctors, appts
