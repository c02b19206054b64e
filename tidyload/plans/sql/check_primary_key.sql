-- Parsed booking ids that are null or repeated, among rows without repeated headers.
SELECT booking_id, count(*)::BIGINT AS rows FROM parsed_bookings WHERE NOT is_header
GROUP BY booking_id HAVING count(*) > 1 OR booking_id IS NULL
