-- uses: bus_series
SELECT scenario, time, min(marginal_cost) AS min_cost, max(marginal_cost) AS max_cost,
       max(marginal_cost) - min(marginal_cost) AS spread, count(DISTINCT marginal_cost) AS levels,
       count(*) AS buses
FROM bus_series WHERE marginal_cost IS NOT NULL GROUP BY scenario, time
