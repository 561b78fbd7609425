-- uses: bus_series
SELECT scenario, id, name, CAST(mean_cost AS DOUBLE) AS mean_cost, CAST(rank AS INTEGER) AS rank FROM (
  SELECT scenario, id, any_value(name) AS name,
         avg(CAST(marginal_cost AS DECIMAL(38, 10))) AS mean_cost,
         rank() OVER (PARTITION BY scenario ORDER BY avg(CAST(marginal_cost AS DECIMAL(38, 10))) DESC) AS rank
  FROM bus_series WHERE marginal_cost IS NOT NULL GROUP BY scenario, id)
WHERE rank <= 10
