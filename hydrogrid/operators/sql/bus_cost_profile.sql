-- uses: bus_series
SELECT id, time, any_value(name) AS name, count(marginal_cost) AS scenarios,
       avg(marginal_cost) AS mean_cost, min(marginal_cost) AS min_cost,
       max(marginal_cost) AS max_cost, stddev_pop(marginal_cost) AS std_cost
FROM bus_series WHERE marginal_cost IS NOT NULL GROUP BY id, time
