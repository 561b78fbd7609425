-- uses: generator_series
SELECT g.scenario, g.time, coalesce(lower(c.type), 'unknown') AS tech, sum(g.CenPgen) AS generation,
       count(*) AS generators
FROM generator_series g LEFT JOIN centralesinfo c ON c.id = g.id
GROUP BY 1, 2, 3
