-- Confirmed and cancelled counts for every clean doctor, zero where there are none.
SELECT d.doctor_id, d.name,
  count(*) FILTER (WHERE a.status = 'confirmed')::BIGINT AS confirmed_appointments,
  count(*) FILTER (WHERE a.status = 'cancelled')::BIGINT AS cancelled_appointments
FROM clean_doctors d LEFT JOIN clean_appointments a ON a.doctor_id = d.doctor_id
GROUP BY d.doctor_id, d.name
