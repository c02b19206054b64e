-- Distinct parsable doctor ids of the doctor sheet.
SELECT DISTINCT doctor_id FROM first_doctors
