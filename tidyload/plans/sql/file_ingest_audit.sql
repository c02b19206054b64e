-- Per source file: rows, repeated headers, valid rows and surviving rows.
SELECT _src_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_header)::BIGINT AS header_rows,
  count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE rn = 1)::BIGINT AS kept_rows
FROM (
  SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY valid, booking_id ORDER BY booking_ts, _src_file, _src_row) END AS rn
  FROM parsed_bookings
)
GROUP BY _src_file
