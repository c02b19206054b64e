-- Every appointment sheet row with its fields parsed by the cleaning rules (no row dropped).
SELECT *,
  NOT is_header AND booking_id IS NOT NULL AND patient_id IS NOT NULL AND doctor_id IS NOT NULL
    AND booking_ts IS NOT NULL AND status IS NOT NULL AS valid
FROM (
  SELECT _src_file, _src_row, raw_booking_id, raw_status, raw_booking_date, is_header, booking_id, patient_id,
    doctor_id64, CASE WHEN doctor_id64 BETWEEN -2147483648 AND 2147483647 THEN CAST(doctor_id64 AS INTEGER) END AS doctor_id,
    CASE WHEN CAST(ts AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN ts END AS booking_ts,
    ts AS unbounded_ts, status
  FROM (
    SELECT _src_file, _src_row, raw_booking_id, raw_status, raw_booking_date, is_header,
      CASE WHEN regexp_full_match(t_booking_id, '[+-]?[0-9]+') THEN TRY_CAST(t_booking_id AS BIGINT) WHEN regexp_full_match(t_booking_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_booking_id AS DOUBLE) = floor(TRY_CAST(t_booking_id AS DOUBLE)) AND abs(TRY_CAST(t_booking_id AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(t_booking_id AS DOUBLE) AS BIGINT) END AS booking_id,
      CASE WHEN regexp_full_match(t_patient_id, '[+-]?[0-9]+') THEN TRY_CAST(t_patient_id AS BIGINT) WHEN regexp_full_match(t_patient_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_patient_id AS DOUBLE) = floor(TRY_CAST(t_patient_id AS DOUBLE)) AND abs(TRY_CAST(t_patient_id AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(t_patient_id AS DOUBLE) AS BIGINT) END AS patient_id,
      CASE WHEN regexp_full_match(t_doctor_id, '[+-]?[0-9]+') THEN TRY_CAST(t_doctor_id AS BIGINT) WHEN regexp_full_match(t_doctor_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_doctor_id AS DOUBLE) = floor(TRY_CAST(t_doctor_id AS DOUBLE)) AND abs(TRY_CAST(t_doctor_id AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(t_doctor_id AS DOUBLE) AS BIGINT) END AS doctor_id64,
      CASE WHEN regexp_full_match(t_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?') THEN try_strptime(substr(t_booking_date, 1, 19), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(round(CAST('0' || substr(t_booking_date, 20) AS DOUBLE) * 1000000) AS BIGINT)) WHEN regexp_full_match(t_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(t_booking_date, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(t_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t_booking_date, '%Y-%m-%d') WHEN regexp_full_match(t_booking_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t_booking_date, '%m/%d/%Y') WHEN regexp_full_match(t_booking_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(t_booking_date, '%Y/%m/%d') END AS ts,
      CASE lower(t_status) WHEN 'confirmed' THEN 'confirmed' WHEN 'confirmado' THEN 'confirmed' WHEN 'confirmada' THEN 'confirmed' WHEN 'cancelled' THEN 'cancelled' WHEN 'canceled' THEN 'cancelled' END AS status, t_booking_date
    FROM (
      SELECT _src_file, _src_row, booking_id AS raw_booking_id, status AS raw_status, booking_date AS raw_booking_date,
        coalesce(contains(lower(booking_id), 'booking'), false) AS is_header,
        trim(booking_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_booking_id,
        trim(patient_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_patient_id,
        trim(doctor_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_doctor_id,
        trim(booking_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_booking_date,
        trim(status, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_status
      FROM booking_sheet
    )
  )
)
