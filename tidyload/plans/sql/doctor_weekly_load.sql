-- Confirmed and cancelled clean appointments per doctor and week starting on Monday.
SELECT doctor_id, CAST(date_trunc('week', booking_date) AS DATE) AS week_start,
  count(*) FILTER (WHERE status = 'confirmed')::BIGINT AS confirmed_appointments,
  count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled_appointments
FROM clean_appointments GROUP BY doctor_id, week_start
