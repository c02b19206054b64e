-- Doctor ids used by clean appointments that the cleaned sheet lacks.
SELECT DISTINCT doctor_id FROM clean_appointments
WHERE doctor_id NOT IN (SELECT doctor_id FROM first_doctors)
