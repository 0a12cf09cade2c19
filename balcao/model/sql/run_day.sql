-- The run date of the full load.
SELECT DATE '2023-12-31' AS hoje
