-- Raw status spellings, how often each occurs and what it maps to.
SELECT raw_status, any_value(status) AS status, count(*)::BIGINT AS rows
FROM parsed_bookings WHERE NOT is_header GROUP BY raw_status
