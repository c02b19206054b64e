-- Confirmed appointments per patient.
SELECT patient_id, count(*)::BIGINT AS confirmed_appointments
FROM clean_appointments WHERE status = 'confirmed' GROUP BY patient_id
