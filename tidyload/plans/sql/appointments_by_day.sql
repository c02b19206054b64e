-- Clean appointments per calendar day and status.
SELECT booking_date, status, count(*)::BIGINT AS appointments FROM clean_appointments GROUP BY booking_date, status
