-- Confirmed appointments per doctor with the doctor's name.
SELECT a.doctor_id, d.name, count(*)::BIGINT AS confirmed_appointments
FROM clean_appointments a JOIN clean_doctors d ON a.doctor_id = d.doctor_id
WHERE a.status = 'confirmed'
GROUP BY a.doctor_id, d.name
