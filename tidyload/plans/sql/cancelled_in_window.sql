-- Cancelled appointments from 2025-10-21 to 2025-10-24 inclusive.
SELECT count(*)::BIGINT AS cancelled_in_window FROM clean_appointments
WHERE status = 'cancelled' AND booking_date BETWEEN DATE '2025-10-21' AND DATE '2025-10-24'
