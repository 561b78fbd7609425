-- uses: bus_series
SELECT scenario, id, any_value(name) AS name, list(time ORDER BY time) AS times,
       list(marginal_cost ORDER BY time) AS marginal_cost, list(DemBarE ORDER BY time) AS DemBarE,
       list(DemBarP ORDER BY time) AS DemBarP, list(BarRetP ORDER BY time) AS BarRetP
FROM bus_series GROUP BY scenario, id
