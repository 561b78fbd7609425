-- Per hydrology label of any result table: scenario number and per-table counts.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
b AS (SELECT replace(Hidro, ' ', '') AS hydro, count(*) AS r, count(DISTINCT id) AS d FROM plpbar GROUP BY 1),
g AS (SELECT replace(Hidro, ' ', '') AS hydro, count(*) AS r, count(DISTINCT id) AS d FROM plpcen GROUP BY 1),
l AS (SELECT replace(Hidro, ' ', '') AS hydro, count(*) AS r, count(DISTINCT id) AS d FROM plplin GROUP BY 1),
labels AS (SELECT hydro FROM b UNION SELECT hydro FROM g UNION SELECT hydro FROM l)
SELECT x.hydro, s.scenario, coalesce(b.r, 0) AS bus_rows, coalesce(g.r, 0) AS generator_rows,
       coalesce(l.r, 0) AS line_rows, coalesce(b.d, 0) AS buses, coalesce(g.d, 0) AS generators,
       coalesce(l.d, 0) AS lines
FROM labels x LEFT JOIN scen s USING (hydro) LEFT JOIN b USING (hydro) LEFT JOIN g USING (hydro)
LEFT JOIN l USING (hydro)
