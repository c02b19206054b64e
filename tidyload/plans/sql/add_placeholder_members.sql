-- Stored doctors plus an Unknown row for each doctor id clean appointments use and they lack.
SELECT doctor_id, name, specialty FROM loaded_doctors
UNION ALL
SELECT DISTINCT doctor_id, 'Unknown', 'Unknown' FROM clean_appointments
WHERE doctor_id NOT IN (SELECT doctor_id FROM loaded_doctors)
