-- Lines touching each bus and its distinct neighbouring buses.
WITH buses AS (
  SELECT DISTINCT b FROM (SELECT id AS b FROM plpbar UNION ALL SELECT bus_a FROM linesinfo
                          UNION ALL SELECT bus_b FROM linesinfo) WHERE b IS NOT NULL AND b <> 0),
ends AS (SELECT id, bus_a AS bus, bus_b AS other FROM linesinfo
         UNION ALL SELECT id, bus_b, bus_a FROM linesinfo),
per AS (SELECT bus, count(DISTINCT id) AS lines,
               count(DISTINCT CASE WHEN other IS NOT NULL AND other <> 0 AND other <> bus THEN other END) AS neighbors
        FROM ends WHERE bus IS NOT NULL AND bus <> 0 GROUP BY bus)
SELECT b.b AS bus_id, coalesce(p.lines, 0) AS lines, coalesce(p.neighbors, 0) AS neighbors
FROM buses b LEFT JOIN per p ON p.bus = b.b
