"""Cleaning rules on small hand-written sheets (made up for the test) and invariants on
the test tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tidyload import jobs
from tidyload.plans import appointments as appt

BOOKING_COLS = "_src_file string, _src_row bigint, booking_id string, patient_id string, doctor_id string, booking_date string, status string, channel string, notes string"
DOCTOR_COLS = "_src_file string, _src_row bigint, doctor_id string, name string, specialty string, office string"


def bookings(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], BOOKING_COLS)


def test_survivor_rules(spark):
    raw = bookings(
        spark,
        [
            ("a.xlsx", 2, "Booking ID", "Patient", "Doctor", "Date", "Status"),  # repeated header
            ("a.xlsx", 3, "1", "34", "7", "2025-10-22 09:00:00", "confirmed"),
            ("a.xlsx", 4, "1", "35", "8", "2025-10-21 09:00:00", "pending"),  # earlier but invalid
            ("b.xlsx", 2, "1.0", "36", "9", "10/22/2025", "Cancelled"),  # same day, midnight: earlier
            ("a.xlsx", 5, "2", "34", "7", "2025-10-23", "confirmed"),  # tie with the next row
            ("b.xlsx", 3, "2", "40", "8", "2025-10-23 00:00:00", "cancelled"),
            ("b.xlsx", 3, "2", "40", "8", "2025-10-23 00:00:00", "cancelled"),  # file read twice
            ("a.xlsx", 6, None, "1", "1", "2025-10-23", "confirmed"),
            ("a.xlsx", 7, "3", "1", "99999999999", "2025-10-23", "confirmed"),  # doctor above 32 bits
            ("a.xlsx", 8, "4", "1e2", " 7 ", "2025/1/2", "\tCONFIRMADO "),
        ],
    )
    got = {r["booking_id"]: r.asDict() for r in appt.clean_appointments(raw).collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1] == {"booking_id": 1, "patient_id": 36, "doctor_id": 9, "booking_date": dt.date(2025, 10, 22), "status": "cancelled"}
    assert got[2]["patient_id"] == 34  # tie goes to the smaller (file, row)
    assert got[4] == {"booking_id": 4, "patient_id": 100, "doctor_id": 7, "booking_date": dt.date(2025, 1, 2), "status": "confirmed"}

    reasons = sorted((r["_src_file"], r["_src_row"], r["reason"]) for r in appt.rejected_bookings(raw).collect())
    assert reasons == [
        ("a.xlsx", 2, "header"),
        ("a.xlsx", 3, "duplicate"),
        ("a.xlsx", 4, "bad_status"),
        ("a.xlsx", 6, "bad_booking_id"),
        ("a.xlsx", 7, "bad_doctor_id"),
        ("b.xlsx", 3, "duplicate"),
        ("b.xlsx", 3, "duplicate"),
    ]
    audit = {r["_src_file"]: r.asDict() for r in appt.file_ingest_audit(raw).collect()}
    assert audit["a.xlsx"] == {"_src_file": "a.xlsx", "rows": 7, "header_rows": 1, "valid_rows": 3, "kept_rows": 2}
    assert audit["b.xlsx"] == {"_src_file": "b.xlsx", "rows": 3, "header_rows": 0, "valid_rows": 3, "kept_rows": 1}


def test_doctors_and_placeholders(spark):
    raw_b = bookings(
        spark,
        [
            ("a", 2, "1", "1", "7", "2025-10-21", "confirmed"),
            ("a", 3, "2", "1", "100005", "2025-10-21", "confirmed"),
            ("a", 4, "3", "1", "555", "2025-10-21", "unknown"),  # rejected: its doctor gets no placeholder
        ],
    )
    raw_d = spark.createDataFrame(
        [
            ("d1", 2, "doctor_id", "Nobody", "specialty", None),
            ("d1", 3, "Doctor ID", "Nobody", "specialty", None),
            ("d1", 4, " 7.0 ", "  Dr. A\t", None, None),
            ("d2", 2, "7", "Duplicate", "x", None),
            ("d1", 5, "8", None, " Dermatology ", None),
            ("d1", 6, "n/a", "Bad", "x", None),
        ],
        DOCTOR_COLS,
    )
    appts = appt.clean_appointments(raw_b)
    got = sorted(tuple(r) for r in appt.clean_doctors(raw_d, appts).collect())
    assert got == [(7, "Dr. A", "nan"), (8, "nan", "Dermatology"), (100005, "Unknown", "Unknown")]
    assert [r[0] for r in appt.placeholder_ids(raw_d, appts).collect()] == [100005]
    rejected = sorted((r["_src_row"], r["reason"]) for r in appt.rejected_doctors(raw_d).collect())
    assert rejected == [(2, "duplicate"), (2, "header"), (3, "bad_doctor_id"), (6, "bad_doctor_id")]


def test_tables_invariants(spark, tables):
    raw = jobs.bookings(spark, tables)
    clean = jobs.clean_appointments(spark, tables).count()
    rejected = jobs.rejected_bookings(spark, tables).count()
    assert clean + rejected == raw.count()
    audit = jobs.file_ingest_audit(spark, tables).agg(F.sum("kept_rows"), F.sum("rows")).first()
    assert audit[0] == clean and audit[1] == raw.count()
    metrics = {r["metric"]: r["value"] for r in jobs.run_metrics(spark, tables).collect()}
    assert metrics["clean_appointments"] == clean
    assert metrics["clean_doctors"] == jobs.clean_doctors(spark, tables).count()
    assert metrics["placeholder_doctors"] == jobs.missing_keys(spark, tables).count()
    report = {r["check"]: r["violations"] for r in jobs.validation_report(spark, tables).collect()}
    assert report == {"primary_key": 0, "not_null": 0, "foreign_key": 0, "allowed_values": 0, "type_range": 0}
    by_doctor = jobs.confirmed_by_doctor(spark, tables).agg(F.sum("confirmed_appointments")).first()[0]
    confirmed = jobs.clean_appointments(spark, tables).where("status = 'confirmed'").count()
    assert by_doctor == confirmed


def test_inferred_dates_follow_first_value(spark):
    raw = bookings(
        spark,
        [
            ("a", 3, "2", "1", "1", "2025-10-21", "confirmed"),
            ("a", 2, "1", "1", "1", "21/10/2025", "confirmed"),  # first in source order: day first
            ("a", 4, "3", "1", "1", "22/10/2025", "confirmed"),
        ],
    )
    got = {r["_src_row"]: r["booking_ts"] for r in appt.parse_timestamp_inferred(raw).collect()}
    assert got == {2: dt.datetime(2025, 10, 21), 3: None, 4: dt.datetime(2025, 10, 22)}


def test_one_booking_spread_over_partitions(spark):
    # made-up rows: most rows share one booking id, some are copies of the same sheet row
    rows = [("c.xlsx", i % 700, "1", str(i % 700), "3", f"2025-10-{10 + i % 700 % 20:02d}", "confirmed") for i in range(2100)]
    rows += [("c.xlsx", 2000 + i, str(10 + i), "5", "3", "2025-10-21", "cancelled") for i in range(50)]
    raw = bookings(spark, rows).repartition(7)
    clean = appt.clean_appointments(raw).collect()
    assert len(clean) == 51
    rejected = appt.rejected_bookings(raw)
    counts = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts == {"duplicate": 2099}
    audit = appt.file_ingest_audit(raw).first()
    assert (audit["rows"], audit["valid_rows"], audit["kept_rows"]) == (2150, 2150, 51)
    survivor = [r for r in clean if r["booking_id"] == 1][0]
    assert survivor["patient_id"] == 0  # earliest day 10, first in sheet order among its copies


def test_parsing_a_sheet_is_compiled(spark, tables, capsys):
    """The JVM interprets generated methods of more than 8,000 bytes instead of compiling them."""
    appt.parse_bookings(spark.read.parquet(f"{tables}/booking_sheet.parquet")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
