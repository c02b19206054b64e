-- Doctors a refresh would insert, update or delete in the stored doctors.
SELECT coalesce(n.doctor_id, o.doctor_id)::BIGINT AS doctor_id,
  CASE WHEN o.doctor_id IS NULL THEN 'insert' WHEN n.doctor_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM clean_doctors n FULL OUTER JOIN loaded_doctors o ON n.doctor_id = o.doctor_id
WHERE o.doctor_id IS NULL OR n.doctor_id IS NULL
   OR n.name IS DISTINCT FROM o.name OR n.specialty IS DISTINCT FROM o.specialty
