-- uses: bus_series
SELECT scenario, time, sum(DemBarP) AS demand_mw, sum(DemBarE) AS demand_mwh, count(*) AS buses
FROM bus_series GROUP BY scenario, time
