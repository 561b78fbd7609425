-- uses: bus_series
-- Block costs of each bus and scenario from highest to lowest.
SELECT scenario, id,
       CAST(row_number() OVER (PARTITION BY scenario, id ORDER BY marginal_cost DESC, time) AS INTEGER) AS position,
       time, name, marginal_cost
FROM bus_series WHERE marginal_cost IS NOT NULL AND NOT isnan(marginal_cost)
