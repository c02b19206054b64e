"""Jobs whose result reference SQL states, compared row for row (as multisets)."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tidyload import jobs
from tidyload.plans import reference_sql

CASES = {
    "clean_appointments": jobs.clean_appointments,
    "clean_doctors": jobs.clean_doctors,
    "confirmed_by_doctor": jobs.confirmed_by_doctor,
    "top_doctor": jobs.top_doctor,
    "patient_confirmed_count": jobs.patient_confirmed_count,
    "cancelled_in_window": jobs.cancelled_in_window,
    "confirmed_by_patient": jobs.confirmed_by_patient,
    "count_by": jobs.count_by,
    "appointments_by_day": jobs.appointments_by_day,
    "appointment_summary_cube": jobs.appointment_summary_cube,
    "booking_revision_history": jobs.booking_revision_history,
    "status_counts_by_doctor": jobs.status_counts_by_doctor,
    "doctors_without_appointments": jobs.doctors_without_appointments,
    "cancelled_by_doctor_in_window": jobs.cancelled_by_doctor_in_window,
    "missing_keys": jobs.missing_keys,
    "doctor_weekly_load": jobs.doctor_weekly_load,
    "cancellation_rate_by_specialty": jobs.cancellation_rate_by_specialty,
    "patient_appointment_history": jobs.patient_appointment_history,
    "rejected_bookings": jobs.rejected_bookings,
    "rejected_doctors": jobs.rejected_doctors,
    "file_ingest_audit": jobs.file_ingest_audit,
    "duplicate_keys": jobs.duplicate_keys,
    "conflicting_duplicate_bookings": jobs.conflicting_duplicate_bookings,
    "check_primary_key": jobs.check_primary_key,
    "check_not_null": jobs.check_not_null,
    "check_allowed_values": jobs.check_allowed_values,
    "check_type_range": jobs.check_type_range,
    "status_vocabulary_profile": jobs.status_vocabulary_profile,
    "appointment_load_changes": jobs.appointment_load_changes,
    "doctor_load_changes": jobs.doctor_load_changes,
    "add_placeholder_members": jobs.add_placeholder_members,
    "distinct_keys": jobs.distinct_keys,
    "run_metrics": jobs.run_metrics,
    "join_dimension": jobs.join_dimension,
    "filter_equals": jobs.filter_equals,
    "filter_date_range": jobs.filter_date_range,
    "sort_rows": jobs.sort_rows,
    "sort_by_measure": jobs.sort_by_measure,
    "top_k": jobs.top_k,
}


def test_first_doctors(spark, tables):
    assert_same(jobs.dedup_keep_first(spark, tables), duck(tables), reference_sql.statement("first_doctors"))
