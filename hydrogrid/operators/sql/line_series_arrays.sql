-- uses: line_series
-- Each line series as arrays in ascending block.
SELECT scenario, id, name, bus_a, bus_b, list(time ORDER BY time) AS times, list(flow ORDER BY time) AS flow,
       list(capacity ORDER BY time) AS capacity
FROM line_series GROUP BY scenario, id, name, bus_a, bus_b
