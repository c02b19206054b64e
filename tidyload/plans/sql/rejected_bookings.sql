-- Every appointment row that is not the survivor of its booking, with its first failure.
SELECT _src_file, _src_row, raw_booking_id AS booking_id,
  CASE WHEN is_header THEN 'header' WHEN booking_id IS NULL THEN 'bad_booking_id'
       WHEN patient_id IS NULL THEN 'bad_patient_id' WHEN doctor_id IS NULL THEN 'bad_doctor_id'
       WHEN booking_ts IS NULL THEN 'bad_booking_date' WHEN status IS NULL THEN 'bad_status' ELSE 'duplicate' END AS reason
FROM (
  SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY valid, booking_id ORDER BY booking_ts, _src_file, _src_row) END AS rn
  FROM parsed_bookings
)
WHERE NOT valid OR rn > 1
