"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The tables are Parquet datasets named ``booking_sheet``, ``doctor_sheet``,
``sheet_files``, ``loaded_doctors`` and ``loaded_bookings`` (see the README). Every job
reads the tables it needs and returns a DataFrame. Most are lazy; jobs that write
(snapshots, quarantine and stored tables) run when called and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions import (
    coerce_integer,
    date_outcome,
    map_vocabulary,
    parse_timestamp,
    to_calendar_date,
    to_day_text,
    to_int32,
)
from tidyload.operators import changes, cleaning, integrity, ordering, reports
from tidyload.plans import appointments as appt
from tidyload.plans.validation import validation_report as _validation_report
from tidyload.plans import history, loading
from tidyload.sinks.csv import read_csv_lines, write_csv_snapshot
from tidyload.sinks.folders import materialize, run_folder
from tidyload.sources import xlsx
from tidyload.sources.tables import read_table

DEFAULT_START = dt.date(2025, 10, 21)
DEFAULT_END = dt.date(2025, 10, 24)


def bookings(spark: SparkSession, tables: str) -> DataFrame:
    """The appointment sheet rows."""
    return read_table(spark, tables, "booking_sheet")


def doctor_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "doctor_sheet")


def appointments_table(spark: SparkSession, tables: str) -> DataFrame:
    return appt.clean_appointments(bookings(spark, tables))


def doctors_table(spark: SparkSession, tables: str) -> DataFrame:
    return appt.clean_doctors(doctor_rows(spark, tables), appointments_table(spark, tables))


def sheet_doctors(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned doctor sheet without placeholders; reports fill missing doctors with
    the placeholder values instead of building the repaired dimension first, so the
    appointments are computed once per report."""
    return appt.sheet_doctors(doctor_rows(spark, tables))


FILL = appt.PLACEHOLDER


def workbook_files(spark: SparkSession, tables: str) -> DataFrame:
    """The workbook files table, dealt out by path so that workbooks decode in parallel."""
    return read_table(spark, tables, "sheet_files").repartition("path")


# -- workbooks ---------------------------------------------------------------------


def xlsx_scan(spark: SparkSession, tables: str) -> DataFrame:
    return xlsx.xlsx_scan(workbook_files(spark, tables))


def normalize_headers(spark: SparkSession, tables: str) -> DataFrame:
    return xlsx.workbook_headers(workbook_files(spark, tables))


def extract_booking_sheets(spark: SparkSession, tables: str) -> DataFrame:
    return appt.extract_booking_sheets(workbook_files(spark, tables))


def extract_doctor_sheets(spark: SparkSession, tables: str) -> DataFrame:
    return appt.extract_doctor_sheets(workbook_files(spark, tables))


# -- clean tables ------------------------------------------------------------------


def clean_appointments(spark: SparkSession, tables: str) -> DataFrame:
    return appointments_table(spark, tables)


def clean_doctors(spark: SparkSession, tables: str) -> DataFrame:
    return doctors_table(spark, tables)


def run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Rows after extract and after cleaning, and placeholder doctors, as (metric, value)."""
    raw_b = bookings(spark, tables)
    raw_d = doctor_rows(spark, tables)
    # counted and used for placeholders, which takes the doctor alone
    clean_a = materialize(appt.clean_appointments(raw_b).select("doctor_id"), "run-metrics")
    placeholders = appt.placeholder_ids(raw_d, clean_a)
    sheet = appt.sheet_doctors(raw_d)

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    parts = [
        metric("raw_appointments", appt.drop_booking_headers(raw_b)),
        metric("raw_doctors", appt.drop_doctor_headers(raw_d)),
        metric("clean_appointments", clean_a),
        metric("clean_doctors", sheet.select("doctor_id").unionByName(placeholders)),
        metric("placeholder_doctors", placeholders),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quarantined appointment rows as a table of their own and return it."""
    return materialize(appt.rejected_bookings(bookings(spark, tables)), "rejected-bookings")


def rejected_doctors(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quarantined doctor rows as a table of their own and return it."""
    return materialize(appt.rejected_doctors(doctor_rows(spark, tables)), "rejected-doctors")


def file_ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    return appt.file_ingest_audit(bookings(spark, tables))


# -- row and column steps ---------------------------------------------------------


def add_placeholder_members(spark: SparkSession, tables: str) -> DataFrame:
    stored = read_table(spark, tables, "loaded_doctors")
    return integrity.add_placeholder_members(stored, appointments_table(spark, tables), "doctor_id", appt.PLACEHOLDER)


def drop_header_rows_exact(spark: SparkSession, tables: str) -> DataFrame:
    return appt.drop_doctor_headers(doctor_rows(spark, tables))


def drop_header_rows_containing(spark: SparkSession, tables: str) -> DataFrame:
    return appt.drop_booking_headers(bookings(spark, tables))


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.drop_incomplete(bookings(spark, tables), list(appt.BOOKING_FIELDS))


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.conform_schema(
        doctor_rows(spark, tables),
        {
            "doctor_id": to_int32(coerce_integer("doctor_id")),
            "name": F.col("name").cast("string"),
            "specialty": F.col("specialty").cast("string"),
        },
    )


def trim_columns(spark: SparkSession, tables: str, null_as: str | None = None) -> DataFrame:
    return cleaning.trim_columns(doctor_rows(spark, tables), ["name", "specialty"], null_as)


def trim_all_strings(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.trim_all_strings(bookings(spark, tables))


def coerce_integer_ids(spark: SparkSession, tables: str, on_lossy: str = "null") -> DataFrame:
    return bookings(spark, tables).select(
        *cleaning.SOURCE_ORDER,
        *[coerce_integer(c, on_lossy).alias(c) for c in ("booking_id", "patient_id", "doctor_id")],
    )


def parse_booking_dates(spark: SparkSession, tables: str) -> DataFrame:
    return bookings(spark, tables).select(
        *cleaning.SOURCE_ORDER, "booking_date", parse_timestamp("booking_date").alias("booking_ts")
    )


def parse_booking_dates_inferred(spark: SparkSession, tables: str) -> DataFrame:
    return appt.parse_timestamp_inferred(bookings(spark, tables))


def map_status_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    return bookings(spark, tables).select(
        *cleaning.SOURCE_ORDER, F.col("status").alias("raw_status"), map_vocabulary("status").alias("status")
    )


def booking_calendar_days(spark: SparkSession, tables: str) -> DataFrame:
    ts = parse_timestamp("booking_date")
    return bookings(spark, tables).select(
        *cleaning.SOURCE_ORDER, to_calendar_date(ts).alias("booking_day"), to_day_text(ts).alias("booking_day_text")
    )


def append_rows(spark: SparkSession, tables: str) -> DataFrame:
    stored = read_table(spark, tables, "loaded_doctors").withColumn("doctor_id", F.col("doctor_id").cast("string"))
    return integrity.append_rows(doctor_rows(spark, tables), stored).select(
        "_src_file", "_src_row", "doctor_id", "name", "specialty", "office"
    )


def distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    ids = doctor_rows(spark, tables).select(to_int32(coerce_integer("doctor_id")).alias("doctor_id"))
    return integrity.distinct_keys(ids, "doctor_id")


def dedup_keep_first(spark: SparkSession, tables: str) -> DataFrame:
    return appt.first_doctors(doctor_rows(spark, tables))


def dedup_keep_earliest(spark: SparkSession, tables: str) -> DataFrame:
    return appt.earliest_bookings(bookings(spark, tables)).select(
        "booking_id", "patient_id", "doctor_id", "booking_ts", "status", *cleaning.SOURCE_ORDER
    )


def join_dimension(spark: SparkSession, tables: str) -> DataFrame:
    joined = reports.attach_dimension(
        appointments_table(spark, tables), sheet_doctors(spark, tables), "doctor_id", ["name", "specialty"], FILL
    )
    return joined.select(*[f.name for f in appt.APPOINTMENTS_SCHEMA.fields], "name", "specialty")


def filter_equals(spark: SparkSession, tables: str, status: str = "confirmed", patient_id: int | None = 34) -> DataFrame:
    return reports.filter_equals(appointments_table(spark, tables), status=status, patient_id=patient_id)


def filter_date_range(spark: SparkSession, tables: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return reports.filter_date_range(appointments_table(spark, tables), "booking_date", start, end)


def count_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reports.count_rows(bookings(spark, tables), "rows")


def count_by(spark: SparkSession, tables: str) -> DataFrame:
    return reports.count_by(appointments_table(spark, tables), ["doctor_id", "status"], "appointments")


# -- ordering ----------------------------------------------------------------------


def sort_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ordering.with_positions(appointments_table(spark, tables), ["booking_date", "booking_id"])


def sort_by_measure(spark: SparkSession, tables: str) -> DataFrame:
    report = reports.confirmed_by_doctor(appointments_table(spark, tables), sheet_doctors(spark, tables), FILL)
    return ordering.with_positions(report, [F.col("confirmed_appointments").desc(), F.col("doctor_id").asc()])


def top_k(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    report = reports.confirmed_by_doctor(appointments_table(spark, tables), sheet_doctors(spark, tables), FILL)
    return ordering.top_k(report, [F.col("confirmed_appointments").desc(), F.col("doctor_id").asc()], k, "position")


# -- checks ------------------------------------------------------------------------


def check_primary_key(spark: SparkSession, tables: str) -> DataFrame:
    return integrity.check_primary_key(appt.parse_bookings(bookings(spark, tables)), ["booking_id"])


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    parsed = cleaning.fence(appt.parse_bookings(bookings(spark, tables)))
    missing = integrity.any_null(["patient_id", "doctor_id", "booking_ts", "status"])
    return cleaning.where_fenced(parsed, missing).select(
        *cleaning.SOURCE_ORDER, "patient_id", "doctor_id", "booking_ts", "status"
    )


def check_foreign_key(spark: SparkSession, tables: str) -> DataFrame:
    sheet = appt.sheet_doctors(doctor_rows(spark, tables))
    return integrity.check_foreign_key(appointments_table(spark, tables), sheet, "doctor_id").select(
        "booking_id", "doctor_id"
    )


def check_allowed_values(spark: SparkSession, tables: str) -> DataFrame:
    rows = appt.drop_booking_headers(bookings(spark, tables))
    return integrity.check_allowed_values(rows, "status", appt.ALLOWED_STATUS).select(*cleaning.SOURCE_ORDER, "status")


def check_type_range(spark: SparkSession, tables: str) -> DataFrame:
    ids = cleaning.fence(
        bookings(spark, tables).select(*cleaning.SOURCE_ORDER, coerce_integer("doctor_id").alias("doctor_id"))
    )
    out_of_range = F.col("doctor_id").isNotNull() & F.col("doctor_id").try_cast("int").isNull()
    return cleaning.where_fenced(ids, out_of_range)


def validation_report(spark: SparkSession, tables: str) -> DataFrame:
    # The checks read the appointments four times; write them once to the shared folder.
    appts = materialize(appointments_table(spark, tables), "validation")
    doctors = appt.clean_doctors(doctor_rows(spark, tables), appts)
    return _validation_report(appts, doctors)


# -- reports -----------------------------------------------------------------------


def confirmed_by_doctor(spark: SparkSession, tables: str) -> DataFrame:
    return reports.confirmed_by_doctor(appointments_table(spark, tables), sheet_doctors(spark, tables), FILL)


def top_doctor(spark: SparkSession, tables: str, k: int = 1) -> DataFrame:
    return reports.top_doctor(appointments_table(spark, tables), sheet_doctors(spark, tables), k, FILL)


def patient_confirmed_count(spark: SparkSession, tables: str, patient_id: int = 34) -> DataFrame:
    return reports.patient_confirmed_count(appointments_table(spark, tables), patient_id)


def cancelled_in_window(spark: SparkSession, tables: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return reports.cancelled_in_window(appointments_table(spark, tables), start, end)


def confirmed_by_patient(spark: SparkSession, tables: str) -> DataFrame:
    return reports.confirmed_by_patient(appointments_table(spark, tables))


def cancelled_by_doctor_in_window(spark: SparkSession, tables: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return reports.cancelled_by_doctor_in_window(
        appointments_table(spark, tables), sheet_doctors(spark, tables), start, end, FILL
    )


def status_counts_by_doctor(spark: SparkSession, tables: str) -> DataFrame:
    return reports.status_counts_by_doctor(appointments_table(spark, tables), sheet_doctors(spark, tables), FILL)


def doctors_without_appointments(spark: SparkSession, tables: str) -> DataFrame:
    # placeholders never qualify (each exists because an appointment uses it)
    return reports.doctors_without_appointments(appointments_table(spark, tables), sheet_doctors(spark, tables))


def doctor_weekly_load(spark: SparkSession, tables: str) -> DataFrame:
    return reports.doctor_weekly_load(appointments_table(spark, tables))


def cancellation_rate_by_specialty(spark: SparkSession, tables: str) -> DataFrame:
    return reports.cancellation_rate_by_specialty(appointments_table(spark, tables), sheet_doctors(spark, tables), FILL)


def patient_appointment_history(spark: SparkSession, tables: str) -> DataFrame:
    return reports.patient_appointment_history(appointments_table(spark, tables))


def appointment_summary_cube(spark: SparkSession, tables: str) -> DataFrame:
    # read three times: to find first visits, and to count
    return reports.appointment_summary_cube(materialize(appointments_table(spark, tables), "summary-cube"))


def booking_revision_history(spark: SparkSession, tables: str) -> DataFrame:
    return history.booking_revisions(bookings(spark, tables))


def appointments_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return reports.appointments_by_day(appointments_table(spark, tables))


# -- profiles and change sets ------------------------------------------------------


def status_vocabulary_profile(spark: SparkSession, tables: str) -> DataFrame:
    rows = appt.drop_booking_headers(bookings(spark, tables))
    return rows.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_status", map_vocabulary("raw_status").alias("status"), "rows"
    )


def date_parse_profile(spark: SparkSession, tables: str) -> DataFrame:
    rows = appt.drop_booking_headers(bookings(spark, tables))
    return rows.groupBy(date_outcome("booking_date").alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    return integrity.duplicate_keys(appt.valid_bookings(bookings(spark, tables)), ["booking_id"], "rows")


def missing_keys(spark: SparkSession, tables: str) -> DataFrame:
    return appt.placeholder_ids(doctor_rows(spark, tables), appointments_table(spark, tables))


def conflicting_duplicate_bookings(spark: SparkSession, tables: str) -> DataFrame:
    return appt.versions_per_booking(bookings(spark, tables))


def appointment_load_changes(spark: SparkSession, tables: str) -> DataFrame:
    return changes.load_changes(
        appointments_table(spark, tables),
        read_table(spark, tables, "loaded_bookings"),
        "booking_id",
        ["patient_id", "doctor_id", "booking_date", "status"],
    )


def doctor_load_changes(spark: SparkSession, tables: str) -> DataFrame:
    return changes.load_changes(
        doctors_table(spark, tables), read_table(spark, tables, "loaded_doctors"), "doctor_id", ["name", "specialty"]
    )


# -- jobs that write ---------------------------------------------------------------


def run_etl(spark: SparkSession, tables: str) -> DataFrame:
    """The whole batch job into a new namespace and snapshot folder of its own."""
    folder = run_folder(spark, "run_etl")
    namespace = f"tidyload_{folder.rsplit('-', 1)[-1]}"
    return loading.run_etl(
        spark, workbook_files(spark, tables), namespace, f"{folder}/snapshots", location=f"{folder}/warehouse"
    )


def snapshot_appointments_csv(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'snapshot')}/appointments"
    write_csv_snapshot(appointments_table(spark, tables), path, list(loading.APPOINTMENT_ORDER))
    return read_csv_lines(spark, path, [f.name for f in appt.APPOINTMENTS_SCHEMA.fields])


def snapshot_doctors_csv(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'snapshot')}/doctors"
    write_csv_snapshot(doctors_table(spark, tables), path, list(loading.DOCTOR_ORDER))
    return read_csv_lines(spark, path, [f.name for f in appt.DOCTORS_SCHEMA.fields])


def export_confirmed_by_doctor_csv(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'export')}/confirmed_by_doctor"
    report = confirmed_by_doctor(spark, tables)
    write_csv_snapshot(report, path, [F.col("confirmed_appointments").desc(), F.col("doctor_id").asc()])
    return read_csv_lines(spark, path, ["doctor_id", "name", "confirmed_appointments"])
