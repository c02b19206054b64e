-- Clean appointments per doctor and status.
SELECT doctor_id, status, count(*)::BIGINT AS appointments FROM clean_appointments GROUP BY doctor_id, status
