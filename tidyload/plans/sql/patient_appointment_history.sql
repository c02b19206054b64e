-- Each patient's clean appointments in date order with the gap to, and id of, the previous one.
SELECT patient_id, booking_id, booking_date, doctor_id, status,
  (row_number() OVER w)::BIGINT AS visit_number,
  (booking_date - lag(booking_date) OVER w)::BIGINT AS days_since_previous,
  lag(booking_id) OVER w AS previous_booking_id
FROM clean_appointments
WINDOW w AS (PARTITION BY patient_id ORDER BY booking_date, booking_id)
