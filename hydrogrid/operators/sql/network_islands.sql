-- Buses labelled with the least bus id of their connected component (recursive reachability).
WITH RECURSIVE buses AS (
  SELECT DISTINCT b FROM (SELECT id AS b FROM plpbar UNION ALL SELECT bus_a FROM linesinfo
                          UNION ALL SELECT bus_b FROM linesinfo) WHERE b IS NOT NULL AND b <> 0),
edges AS (
  SELECT bus_a AS s, bus_b AS d FROM linesinfo WHERE bus_a <> 0 AND bus_b <> 0 AND bus_a <> bus_b
  UNION SELECT bus_b, bus_a FROM linesinfo WHERE bus_a <> 0 AND bus_b <> 0 AND bus_a <> bus_b),
reach(src, dst) AS (
  SELECT b, b FROM buses
  UNION SELECT r.src, e.d FROM reach r JOIN edges e ON e.s = r.dst)
SELECT src AS bus_id, min(dst) AS island, count(*) AS island_size FROM reach GROUP BY src
