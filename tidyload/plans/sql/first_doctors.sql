-- Doctors kept from the sheet: header rows and bad ids dropped, first row per id in source order.
SELECT doctor_id, name, specialty, _src_file, _src_row
FROM (
  SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY _src_file, _src_row) AS rn
  FROM parsed_doctors WHERE NOT is_header AND doctor_id IS NOT NULL
)
WHERE rn = 1
