-- Booking ids on two or more valid rows.
SELECT booking_id, count(*)::BIGINT AS rows FROM parsed_bookings WHERE valid GROUP BY booking_id HAVING count(*) > 1
