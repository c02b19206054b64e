-- Appointments by month, doctor and patient segment with every subtotal.
SELECT month, doctor_id, patient_segment, count(*) FILTER (status = 'confirmed') AS confirmed_appointments,
  count(*) FILTER (status = 'cancelled') AS cancelled_appointments, count(DISTINCT patient_id) AS patients
FROM (
  SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, doctor_id, patient_id, status,
    CASE WHEN row_number() OVER (PARTITION BY patient_id ORDER BY booking_date, booking_id) = 1 THEN 'new' ELSE 'returning' END AS patient_segment
  FROM clean_appointments
)
GROUP BY CUBE (month, doctor_id, patient_segment)
