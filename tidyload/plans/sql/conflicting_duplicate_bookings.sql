-- Booking ids whose valid rows disagree on patient, doctor, day or status.
SELECT booking_id, count(DISTINCT (patient_id, doctor_id, CAST(booking_ts AS DATE), status))::BIGINT AS versions,
  count(*)::BIGINT AS rows
FROM parsed_bookings WHERE valid GROUP BY booking_id
HAVING count(DISTINCT (patient_id, doctor_id, CAST(booking_ts AS DATE), status)) >= 2
