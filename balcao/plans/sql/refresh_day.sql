-- The run date of the refresh.
SELECT DATE '2024-01-01' AS hoje
