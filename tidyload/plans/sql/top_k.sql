-- The three doctors with most confirmed appointments.
SELECT * FROM sort_by_measure WHERE position <= 3
