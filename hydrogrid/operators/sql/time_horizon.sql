-- The study horizon: the last block of the line results.
SELECT CAST(max(time) AS INTEGER) AS T FROM plplin
