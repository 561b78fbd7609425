-- uses: bus_series
WITH demand AS (SELECT scenario, time, sum(DemBarP) AS x FROM bus_series GROUP BY 1, 2),
samples AS (SELECT b.id, d.x, b.marginal_cost AS y FROM bus_series b JOIN demand d USING (scenario, time)
            WHERE b.marginal_cost IS NOT NULL AND d.x IS NOT NULL),
agg AS (SELECT id, count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy,
               var_pop(x) AS vx, var_pop(y) AS vy FROM samples GROUP BY id)
SELECT id, n,
       CASE WHEN n >= 2 AND vx > 1e-12 * mx * mx THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 1e-12 * mx * mx THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 1e-12 * mx * mx AND vy > 1e-12 * my * my THEN cxy * cxy / (vx * vy) END AS r2
FROM agg
