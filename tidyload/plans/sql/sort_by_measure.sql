-- The confirmed-by-doctor report numbered by count descending, then doctor id.
SELECT *, row_number() OVER (ORDER BY confirmed_appointments DESC, doctor_id)::BIGINT AS position
FROM confirmed_by_doctor
