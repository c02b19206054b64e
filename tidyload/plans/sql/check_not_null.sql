-- Rows without repeated headers whose patient, doctor, date or status does not parse.
SELECT _src_file, _src_row, patient_id, doctor_id, booking_ts, status FROM parsed_bookings
WHERE NOT is_header AND (patient_id IS NULL OR doctor_id IS NULL OR booking_ts IS NULL OR status IS NULL)
