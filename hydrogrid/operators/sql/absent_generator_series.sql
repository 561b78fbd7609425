-- Connected generators with no result row in a scenario.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
firsts AS (SELECT id, arg_min({'b': bus_id}, src_pos) AS f FROM plpcen GROUP BY id),
conn AS (SELECT id FROM firsts WHERE f.b IS NOT NULL AND f.b <> 0)
SELECT s.scenario, s.hydro, k.id FROM scen s CROSS JOIN conn k
WHERE NOT EXISTS (SELECT 1 FROM plpcen p WHERE p.id = k.id AND replace(p.Hidro, ' ', '') = s.hydro)
