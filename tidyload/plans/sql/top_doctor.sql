-- The doctor with most confirmed appointments; the lower id wins a tie.
SELECT * FROM confirmed_by_doctor ORDER BY confirmed_appointments DESC, doctor_id LIMIT 1
