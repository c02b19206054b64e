-- Appointments dated from 2025-10-21 to 2025-10-24 inclusive.
SELECT * FROM clean_appointments WHERE booking_date BETWEEN DATE '2025-10-21' AND DATE '2025-10-24'
