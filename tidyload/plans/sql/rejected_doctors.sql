-- Doctor rows not kept before placeholders, with the reason.
SELECT _src_file, _src_row, raw_doctor_id AS doctor_id,
  CASE WHEN is_header THEN 'header' WHEN doctor_id IS NULL THEN 'bad_doctor_id' ELSE 'duplicate' END AS reason
FROM (
  SELECT *, CASE WHEN NOT is_header AND doctor_id IS NOT NULL
    THEN row_number() OVER (PARTITION BY is_header, doctor_id ORDER BY _src_file, _src_row) END AS rn
  FROM parsed_doctors
)
WHERE is_header OR doctor_id IS NULL OR rn > 1
