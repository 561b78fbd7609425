-- uses: bus_series
SELECT scenario, CAST(row_number() OVER (PARTITION BY scenario ORDER BY demand_mw DESC, time) AS INTEGER) AS position,
       time, demand_mw
FROM (SELECT scenario, time, CAST(sum(CAST(DemBarP AS DECIMAL(38, 10))) AS DOUBLE) AS demand_mw
      FROM bus_series GROUP BY 1, 2)
WHERE demand_mw IS NOT NULL
