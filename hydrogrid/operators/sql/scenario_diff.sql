-- uses: bus_series
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
a AS (SELECT b.id, b.time, b.marginal_cost FROM bus_series b JOIN scen s USING (scenario) WHERE s.hydro = 'Sim1'),
c AS (SELECT b.id, b.time, b.marginal_cost FROM bus_series b JOIN scen s USING (scenario) WHERE s.hydro = 'Sim2')
SELECT a.id, a.time, a.marginal_cost AS cost_a, c.marginal_cost AS cost_b,
       c.marginal_cost - a.marginal_cost AS diff
FROM a JOIN c USING (id, time)
