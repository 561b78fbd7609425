-- Least number of lines from bus 1 to every bus it reaches (breadth-first, recursive).
WITH RECURSIVE buses AS (
  SELECT DISTINCT b FROM (SELECT id AS b FROM plpbar UNION ALL SELECT bus_a FROM linesinfo
                          UNION ALL SELECT bus_b FROM linesinfo) WHERE b IS NOT NULL AND b <> 0),
edges AS (
  SELECT bus_a AS s, bus_b AS d FROM linesinfo WHERE bus_a <> 0 AND bus_b <> 0 AND bus_a <> bus_b
  UNION SELECT bus_b, bus_a FROM linesinfo WHERE bus_a <> 0 AND bus_b <> 0 AND bus_a <> bus_b),
bfs(b, h) AS (
  SELECT b, 0 FROM buses WHERE b = 1
  UNION SELECT e.d, bfs.h + 1 FROM bfs JOIN edges e ON e.s = bfs.b WHERE bfs.h < (SELECT count(*) FROM buses))
SELECT b AS bus_id, CAST(min(h) AS INTEGER) AS hops FROM bfs GROUP BY b
