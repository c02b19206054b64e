-- Confirmed appointments of patient 34 over all dates.
SELECT count(*)::BIGINT AS confirmed_appointments_for_patient_34
FROM clean_appointments WHERE status = 'confirmed' AND patient_id = 34
