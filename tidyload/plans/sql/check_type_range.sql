-- Doctor ids that parse as 64-bit integers but do not fit 32 bits.
SELECT _src_file, _src_row, doctor_id64 AS doctor_id FROM parsed_bookings
WHERE doctor_id64 IS NOT NULL AND doctor_id64 NOT BETWEEN -2147483648 AND 2147483647
