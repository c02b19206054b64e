-- Cancelled appointments per doctor from 2025-10-21 to 2025-10-24 inclusive.
SELECT a.doctor_id, d.name, count(*)::BIGINT AS cancelled_appointments
FROM clean_appointments a JOIN clean_doctors d ON a.doctor_id = d.doctor_id
WHERE a.status = 'cancelled' AND a.booking_date BETWEEN DATE '2025-10-21' AND DATE '2025-10-24'
GROUP BY a.doctor_id, d.name
