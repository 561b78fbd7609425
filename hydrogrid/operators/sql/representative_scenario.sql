-- uses: bus_series
WITH cells AS (SELECT scenario, id, time, marginal_cost AS cost
               FROM bus_series WHERE marginal_cost IS NOT NULL),
means AS (SELECT id, time, CAST(avg(CAST(cost AS DECIMAL(38, 10))) AS DOUBLE) AS mean_cost FROM cells GROUP BY 1, 2),
dist AS (SELECT c.scenario,
                sqrt(CAST(sum(CAST((c.cost - m.mean_cost) * (c.cost - m.mean_cost) AS DECIMAL(38, 20))) AS DOUBLE)) AS distance,
                count(*) AS cells
         FROM cells c JOIN means m USING (id, time) GROUP BY 1),
scen AS (SELECT replace(Hidro, ' ', '') AS hydro,
                CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
         FROM plpbar GROUP BY 1)
SELECT d.scenario, s.hydro, d.distance, d.cells FROM dist d JOIN scen s USING (scenario)
WHERE d.cells > 0 ORDER BY d.distance, d.scenario LIMIT 1
