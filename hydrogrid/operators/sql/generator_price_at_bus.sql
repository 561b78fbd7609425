-- uses: bus_series, generator_series
SELECT g.scenario, g.id, g.time, g.bus_id, g.CenPgen, b.marginal_cost,
       g.CenPgen * b.marginal_cost AS revenue
FROM generator_series g
LEFT JOIN bus_series b ON b.scenario = g.scenario AND b.id = g.bus_id AND b.time = g.time
