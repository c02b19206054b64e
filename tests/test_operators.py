"""Column and row operators, and the specialty report, on hand-written rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from tidyload.operators import cleaning, integrity, reports


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rows_with_a_missing_required_field_are_dropped(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "x"), (None, "b", "y"), (3, "", None)], "id int, name string, note string")
    assert rows(cleaning.drop_incomplete(df, ["id", "name"])) == [(1, "a", None), (3, "", None)]
    with pytest.raises(ValueError, match="absent"):
        cleaning.drop_incomplete(df, ["id", "office"])


def test_only_target_columns_stay_with_their_types(spark):
    df = spark.createDataFrame([("x", "7", "n")], "office string, doctor_id string, name string")
    out = cleaning.conform_schema(df, StructType.fromDDL("doctor_id int, name string"))
    assert out.dtypes == [("doctor_id", "int"), ("name", "string")] and rows(out) == [(7, "n")]


def test_white_space_is_trimmed(spark):
    df = spark.createDataFrame([(" f ", 1, "\t a b \n", None), ("g", 2, "", "  ")], "_src_file string, n int, name string, note string")
    assert rows(cleaning.trim_columns(df, ["name", "absent"])) == [(" f ", 1, "a b", None), ("g", 2, "", "  ")]
    assert rows(cleaning.trim_columns(df, ["note"], null_as="-")) == [(" f ", 1, "\t a b \n", "-"), ("g", 2, "", "")]
    assert rows(cleaning.trim_all_strings(df)) == [(" f ", 1, "a b", None), ("g", 2, "", "")]


def test_appended_rows_are_aligned_by_name(spark):
    left = spark.createDataFrame([(1, "a")], "id int, name string")
    right = spark.createDataFrame([("b", 2, "x"), ("b", 2, "x")], "name string, id int, note string")
    assert rows(integrity.append_rows(left, right)) == [(1, "a", None), (2, "b", "x"), (2, "b", "x")]


def test_specialties_ignore_case_and_count_idle_doctors(spark):
    doctors = spark.createDataFrame([(1, "VENOUS CARE"), (2, "Venous Care"), (3, "Skin"), (4, None)], "doctor_id int, specialty string")
    day = dt.date(2025, 10, 21)
    appointments = spark.createDataFrame(
        [(1, 1, 1, day, "cancelled"), (2, 1, 2, day, "confirmed"), (3, 1, 2, day, "confirmed"), (4, 1, 9, day, "cancelled"), (5, 1, 4, day, "confirmed")],
        "booking_id long, patient_id long, doctor_id int, booking_date date, status string",
    )
    found = reports.cancellation_rate_by_specialty(appointments, doctors, {"specialty": "Unknown"})
    assert sorted(rows(found), key=str) == sorted(
        [("Venous Care", 2, 3, 1, 1 / 3), ("Skin", 1, 0, 0, None), ("Unknown", 1, 1, 1, 1.0), (None, 1, 1, 0, 0.0)], key=str
    )
