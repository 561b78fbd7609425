-- uses: load_generator_info
WITH RECURSIVE link AS (
  SELECT id, serie_hidro_gen AS nxt FROM load_generator_info
  WHERE serie_hidro_gen <> 0 AND serie_hidro_gen IN (SELECT id FROM load_generator_info)),
walk(start, node, passed) AS (
  SELECT id, id, 1 FROM load_generator_info
  UNION ALL
  SELECT w.start, l.nxt, w.passed + 1 FROM walk w JOIN link l ON l.id = w.node
  WHERE w.passed <= (SELECT count(*) FROM load_generator_info)),
path AS (
  SELECT w.start AS id, CAST(count(*) AS INTEGER) AS plants, CASE WHEN count(g.efficiency) = count(*) THEN sum(g.efficiency) END AS water_yield
  FROM walk w JOIN load_generator_info g ON g.id = w.node GROUP BY w.start
  HAVING count(*) <= (SELECT count(*) FROM load_generator_info))
SELECT g.id, g.CenName AS name, p.plants, p.water_yield, (VembIn - VembMin) * water_yield AS start_energy, (VembFin - VembMin) * water_yield AS end_energy
FROM load_generator_info g LEFT JOIN path p ON p.id = g.id
WHERE VembIn IS NOT NULL OR VembFin IS NOT NULL
