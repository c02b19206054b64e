-- Clean appointments numbered by date, then booking id.
SELECT *, row_number() OVER (ORDER BY booking_date, booking_id)::BIGINT AS position FROM clean_appointments
