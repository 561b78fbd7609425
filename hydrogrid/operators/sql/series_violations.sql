-- Findings that break full series: missing and repeated blocks, ambiguous ids, unresolved lines and endpoints.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
horizon AS (SELECT max(time) AS T FROM plplin),
conn AS (
  SELECT id FROM (SELECT id, arg_min({'b': bus_id}, src_pos) AS f FROM plpcen GROUP BY id)
  WHERE f.b IS NOT NULL AND f.b <> 0),
resolved AS (
  SELECT id, bus_a, bus_b FROM linesinfo
  WHERE replace(LinName, ' ', '') IN (SELECT replace(LinName, ' ', '') FROM plplin)),
rows AS (
  SELECT 'bus' AS entity, replace(Hidro, ' ', '') AS hydro, id, time FROM plpbar
  UNION ALL
  SELECT 'generator', replace(Hidro, ' ', ''), id, time FROM plpcen WHERE id IN (SELECT id FROM conn)
  UNION ALL
  SELECT 'line', replace(Hidro, ' ', ''), id, time FROM plplin WHERE id IN (SELECT id FROM resolved)),
counts AS (
  SELECT r.entity, s.scenario, r.id, r.time, count(*) AS n
  FROM rows r JOIN scen s USING (hydro) GROUP BY 1, 2, 3, 4),
series AS (SELECT DISTINCT entity, scenario, id FROM counts),
blocks AS (SELECT CAST(unnest(range(1, (SELECT T FROM horizon) + 1)) AS INTEGER) AS time)
SELECT 'missing_block' AS finding, s.entity, s.scenario, s.id, b.time, CAST(NULL AS BIGINT) AS n
FROM series s CROSS JOIN blocks b
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.entity = s.entity AND c.scenario = s.scenario
                  AND c.id = s.id AND c.time = b.time)
UNION ALL
SELECT 'repeated_block', entity, scenario, id, CAST(time AS INTEGER), n FROM counts
WHERE n > 1 AND time BETWEEN 1 AND (SELECT T FROM horizon)
UNION ALL
SELECT 'ambiguous_id', 'bus', NULL, id, NULL, count(DISTINCT replace(BarName, ' ', ''))
FROM plpbar GROUP BY id HAVING count(DISTINCT replace(BarName, ' ', '')) > 1
UNION ALL
SELECT 'ambiguous_id', 'generator', NULL, id, NULL, n FROM (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT id, replace(CenName, ' ', '') AS a, bus_id FROM plpcen)
  GROUP BY id) WHERE n > 1
UNION ALL
SELECT 'ambiguous_id', 'line', NULL, id, NULL, n FROM (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT id, replace(LinName, ' ', '') AS a, bus_a, bus_b FROM plplin)
  GROUP BY id) WHERE n > 1
UNION ALL
SELECT DISTINCT 'unresolved_line', 'line', NULL, id, NULL, NULL FROM plplin
WHERE replace(LinName, ' ', '') NOT IN (SELECT replace(LinName, ' ', '') FROM linesinfo)
UNION ALL
SELECT DISTINCT 'unresolved_endpoint', 'line', NULL, e.bus, NULL, NULL
FROM (SELECT bus_a AS bus FROM resolved UNION ALL SELECT bus_b FROM resolved) e
WHERE e.bus IS NOT NULL AND e.bus NOT IN (SELECT id FROM plpbar)
