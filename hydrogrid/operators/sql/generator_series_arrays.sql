-- uses: generator_series
-- Each generator series as arrays in ascending block.
SELECT scenario, id, bus_id, name, list(time ORDER BY time) AS times, list(CenPgen ORDER BY time) AS CenPgen,
       list(CenCVar ORDER BY time) AS CenCVar, list(CenQgen ORDER BY time) AS CenQgen
FROM generator_series GROUP BY scenario, id, bus_id, name
