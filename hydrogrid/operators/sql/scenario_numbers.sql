-- Hydrologies of the bus results numbered 1..H by first appearance.
SELECT replace(Hidro, ' ', '') AS hydro,
       CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario,
       min(src_pos) AS first_pos
FROM plpbar GROUP BY 1
