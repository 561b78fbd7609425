-- uses: bus_series
SELECT scenario, id, time, marginal_cost,
       avg(marginal_cost) OVER w AS ma4, CAST(count(*) OVER w AS INTEGER) AS window_rows
FROM bus_series
WINDOW w AS (PARTITION BY scenario, id ORDER BY time RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
