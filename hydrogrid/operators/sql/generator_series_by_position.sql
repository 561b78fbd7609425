-- uses: generator_series, absent_generator_series
-- The y-th row of a connected generator in a scenario, in file order, labelled block y; absent series as zeros.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
gens AS (
  SELECT id, arg_min({'n': replace(CenName, ' ', ''), 'b': bus_id}, src_pos) AS f FROM plpcen GROUP BY id),
ranked AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, CenPgen, CenCVar, CenQgen,
         CAST(row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id ORDER BY src_pos) AS INTEGER) AS time
  FROM plpcen)
SELECT s.scenario, r.id, r.time, g.f.b AS bus_id, g.f.n AS name, r.CenPgen, r.CenPgen AS value, r.CenCVar, r.CenQgen
FROM ranked r JOIN scen s USING (hydro) JOIN gens g USING (id)
WHERE g.f.b IS NOT NULL AND g.f.b <> 0 AND r.time <= (SELECT max(time) FROM plplin)
UNION ALL
SELECT z.scenario, z.id, z.time, z.bus_id, z.name, z.CenPgen, z.value, z.CenCVar, z.CenQgen
FROM generator_series z JOIN absent_generator_series a ON a.scenario = z.scenario AND a.id = z.id
