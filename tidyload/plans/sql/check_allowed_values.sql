-- Raw statuses other than exactly confirmed or cancelled.
SELECT _src_file, _src_row, raw_status AS status FROM parsed_bookings
WHERE NOT is_header AND raw_status IS NOT NULL AND raw_status NOT IN ('confirmed', 'cancelled')
