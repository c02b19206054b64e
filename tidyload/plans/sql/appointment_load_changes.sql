-- Bookings a refresh would insert, update or delete in the stored appointments.
SELECT coalesce(n.booking_id, o.booking_id) AS booking_id,
  CASE WHEN o.booking_id IS NULL THEN 'insert' WHEN n.booking_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM clean_appointments n FULL OUTER JOIN loaded_bookings o ON n.booking_id = o.booking_id
WHERE o.booking_id IS NULL OR n.booking_id IS NULL
   OR n.patient_id IS DISTINCT FROM o.patient_id OR n.doctor_id IS DISTINCT FROM o.doctor_id
   OR n.booking_date IS DISTINCT FROM o.booking_date OR n.status IS DISTINCT FROM o.status
