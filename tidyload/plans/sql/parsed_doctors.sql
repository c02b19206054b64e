-- Every doctor sheet row with its header flag, parsed 32-bit id and stripped text.
SELECT _src_file, _src_row, raw_doctor_id, is_header,
  CASE WHEN id64 BETWEEN -2147483648 AND 2147483647 THEN CAST(id64 AS INTEGER) END AS doctor_id, name, specialty
FROM (
  SELECT _src_file, _src_row, doctor_id AS raw_doctor_id,
    lower(doctor_id) IS NOT DISTINCT FROM 'doctor_id' AS is_header,
    CASE WHEN regexp_full_match(t_doctor_id, '[+-]?[0-9]+') THEN TRY_CAST(t_doctor_id AS BIGINT) WHEN regexp_full_match(t_doctor_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_doctor_id AS DOUBLE) = floor(TRY_CAST(t_doctor_id AS DOUBLE)) AND abs(TRY_CAST(t_doctor_id AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(t_doctor_id AS DOUBLE) AS BIGINT) END AS id64,
    coalesce(trim(name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 'nan') AS name,
    coalesce(trim(specialty, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 'nan') AS specialty
  FROM (SELECT *, trim(doctor_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_doctor_id FROM doctor_sheet)
)
