-- Each clean appointment with its doctor's name and specialty.
SELECT a.doctor_id, a.booking_id, a.patient_id, a.booking_date, a.status, d.name, d.specialty
FROM clean_appointments a JOIN clean_doctors d ON a.doctor_id = d.doctor_id
