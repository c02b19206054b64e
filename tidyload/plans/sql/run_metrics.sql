-- Rows after extract and after cleaning, and the placeholder doctors.
SELECT 'raw_appointments' AS metric, count(*)::BIGINT AS value FROM parsed_bookings WHERE NOT is_header
UNION ALL SELECT 'raw_doctors', count(*)::BIGINT FROM parsed_doctors WHERE NOT is_header
UNION ALL SELECT 'clean_appointments', count(*)::BIGINT FROM clean_appointments
UNION ALL SELECT 'clean_doctors', count(*)::BIGINT FROM clean_doctors
UNION ALL SELECT 'placeholder_doctors', count(*)::BIGINT FROM missing_keys
