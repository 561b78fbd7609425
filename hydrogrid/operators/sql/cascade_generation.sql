-- uses: generator_series, hydro_cascades
SELECT g.scenario, g.time, c.root, count(*) AS plants, sum(g.CenPgen) AS generation
FROM generator_series g
JOIN hydro_cascades c ON c.id = g.id
WHERE c.root IN (SELECT root FROM hydro_cascades WHERE root IS NOT NULL GROUP BY root HAVING count(*) >= 2)
GROUP BY 1, 2, 3
