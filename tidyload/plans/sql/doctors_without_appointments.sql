-- Clean doctors that no clean appointment refers to.
SELECT doctor_id, name, specialty FROM clean_doctors
WHERE doctor_id NOT IN (SELECT doctor_id FROM clean_appointments)
