-- Distinct (generator id, cleaned name, bus) with the constant type, first position and ordinal.
SELECT id, name, 'otros' AS tipo, bus_id, first_pos, row_number() OVER (ORDER BY first_pos) - 1 AS ordinal
FROM (SELECT id, replace(CenName, ' ', '') AS name, bus_id, min(src_pos) AS first_pos
      FROM plpcen GROUP BY 1, 2, 3)
