-- Cancelled share of clean appointments per doctor specialty, whatever its case (placeholders form the Unknown group).
SELECT max(d.specialty) AS specialty,
  count(DISTINCT d.doctor_id)::BIGINT AS doctors,
  count(a.booking_id)::BIGINT AS appointments,
  count(a.booking_id) FILTER (WHERE a.status = 'cancelled')::BIGINT AS cancelled_appointments,
  (count(a.booking_id) FILTER (WHERE a.status = 'cancelled'))::DOUBLE / nullif(count(a.booking_id), 0) AS cancellation_rate
FROM clean_doctors d LEFT JOIN clean_appointments a ON a.doctor_id = d.doctor_id
GROUP BY lower(d.specialty)
