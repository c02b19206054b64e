"""Tables that jobs write for their own use hold only what later steps read."""

from tidyload import jobs
from tidyload.plans import appointments as appt

BOOKINGS = "_src_file string, _src_row long, booking_id string, patient_id string, doctor_id string, booking_date string, status string"
DOCTORS = "_src_file string, _src_row long, doctor_id string, name string, specialty string"
# made-up sheet rows: a booking, a copy of it and one without a usable date
ROWS = [("a", 1, "1", "34", "7", "2025-10-21", "confirmed"), ("a", 2, "1", "34", "7", "2025-10-21", "confirmed"), ("b", 1, "2", "35", "7", "soon", "confirmed")]


def _written(spark, result, label):
    return set(spark.read.parquet(*[f for f in result.inputFiles() if f"/{label}-" in f]).columns)


def test_fates_of_rows_need_no_other_values(spark):
    result = appt.rejected_bookings(spark.createDataFrame(ROWS, BOOKINGS))
    assert not _written(spark, result, "judged-bookings") & {"patient_id", "doctor_id", "status"}
    assert {tuple(r) for r in result.collect()} == {("a", 2, "1", "duplicate"), ("b", 1, "2", "bad_booking_date")}


def test_file_audit_needs_no_raw_ids(spark):
    result = appt.file_ingest_audit(spark.createDataFrame(ROWS, BOOKINGS))
    assert not _written(spark, result, "judged-bookings") & {"patient_id", "doctor_id", "status", "raw_booking_id"}
    assert {tuple(r) for r in result.collect()} == {("a", 2, 0, 2, 1), ("b", 1, 0, 0, 0)}


def test_run_metrics_keep_doctors_alone(spark, scratch):
    spark.createDataFrame(ROWS, BOOKINGS).write.parquet(f"{scratch}/booking_sheet.parquet")
    spark.createDataFrame([("d", 1, "8", "B", "x")], DOCTORS).write.parquet(f"{scratch}/doctor_sheet.parquet")
    result = jobs.run_metrics(spark, scratch)
    assert _written(spark, result, "run-metrics") == {"doctor_id"}
    assert dict(map(tuple, result.collect())) == {
        "raw_appointments": 3, "raw_doctors": 1, "clean_appointments": 1, "clean_doctors": 2, "placeholder_doctors": 1,
    }
