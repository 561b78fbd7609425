-- uses: generator_series
SELECT scenario, bus_id, time, sum(CenPgen) AS generation, count(*) AS generators
FROM generator_series GROUP BY scenario, bus_id, time
