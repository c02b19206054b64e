-- Clean doctors: the kept sheet rows plus an Unknown row per doctor id that clean
-- appointments use and the sheet lacks.
SELECT doctor_id, name, specialty FROM first_doctors
UNION ALL
SELECT DISTINCT doctor_id, 'Unknown', 'Unknown' FROM clean_appointments
WHERE doctor_id NOT IN (SELECT doctor_id FROM first_doctors)
