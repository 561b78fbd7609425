-- uses: bus_series, generator_series
SELECT b.scenario, b.id, b.time,
       CASE WHEN g.generators IS NULL THEN 0.0 ELSE g.generation END AS generation,
       b.DemBarP AS demand,
       (CASE WHEN g.generators IS NULL THEN 0.0 ELSE g.generation END) - b.DemBarP AS net
FROM bus_series b
LEFT JOIN (SELECT scenario, bus_id, time, sum(CenPgen) AS generation, count(*) AS generators
           FROM generator_series GROUP BY 1, 2, 3) g
  ON g.scenario = b.scenario AND g.bus_id = b.id AND g.time = b.time
