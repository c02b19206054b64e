-- Confirmed appointments of patient 34.
SELECT * FROM clean_appointments WHERE status = 'confirmed' AND patient_id = 34
