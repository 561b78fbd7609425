-- Distinct (bus id, cleaned name) with first position and 0-based ordinal.
SELECT id, name, first_pos, row_number() OVER (ORDER BY first_pos) - 1 AS ordinal
FROM (SELECT id, replace(BarName, ' ', '') AS name, min(src_pos) AS first_pos FROM plpbar GROUP BY 1, 2)
