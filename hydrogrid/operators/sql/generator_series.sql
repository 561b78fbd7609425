-- Per scenario, connected generator and block; wholly absent series filled with T zero rows.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
horizon AS (SELECT max(time) AS T FROM plplin),
firsts AS (
  SELECT id, arg_min({'n': replace(CenName, ' ', ''), 'b': bus_id}, src_pos) AS f
  FROM plpcen GROUP BY id),
conn AS (SELECT id, f.n AS name, f.b AS bus_id FROM firsts WHERE f.b IS NOT NULL AND f.b <> 0),
rows AS (SELECT replace(Hidro, ' ', '') AS hydro, * EXCLUDE (Hidro) FROM plpcen),
present AS (
  SELECT s.scenario, r.id, r.time, r.CenPgen, r.CenCVar, r.CenQgen
  FROM rows r JOIN scen s USING (hydro)
  WHERE r.time BETWEEN 1 AND (SELECT T FROM horizon)
  QUALIFY row_number() OVER (PARTITION BY s.scenario, r.id, r.time ORDER BY r.src_pos DESC) = 1),
has AS (SELECT DISTINCT s.scenario, r.id FROM rows r JOIN scen s USING (hydro)),
absent AS (
  SELECT s.scenario, k.id FROM scen s CROSS JOIN conn k
  WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.scenario = s.scenario AND h.id = k.id))
SELECT p.scenario, p.id, p.time, k.bus_id, k.name, p.CenPgen, p.CenPgen AS value, p.CenCVar, p.CenQgen
FROM present p JOIN conn k USING (id)
UNION ALL
SELECT a.scenario, a.id, CAST(b.time AS INTEGER), k.bus_id, k.name, 0.0, 0.0, 0.0, 0.0
FROM absent a JOIN conn k USING (id)
CROSS JOIN (SELECT unnest(range(1, (SELECT T FROM horizon) + 1)) AS time) b
