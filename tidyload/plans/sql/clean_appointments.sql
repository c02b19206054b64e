-- Clean appointments: valid rows, then per booking the earliest moment (source order breaks ties).
SELECT booking_id, patient_id, doctor_id, CAST(booking_ts AS DATE) AS booking_date, status
FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booking_ts, _src_file, _src_row) AS rn
  FROM parsed_bookings WHERE valid
)
WHERE rn = 1
