-- uses: bus_series
WITH per AS (
  SELECT scenario, sum(CAST(DemBarE AS DECIMAL(38, 10))) AS energy,
         sum(CAST(marginal_cost * DemBarE AS DECIMAL(38, 10))) AS weighted
  FROM bus_series WHERE marginal_cost IS NOT NULL AND DemBarE IS NOT NULL GROUP BY scenario),
scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
costs AS (
  SELECT p.scenario, s.hydro, CAST(p.energy AS DOUBLE) AS energy,
         CASE WHEN p.energy <> 0 THEN CAST(p.weighted AS DOUBLE) / CAST(p.energy AS DOUBLE) END AS avg_cost
  FROM per p JOIN scen s USING (scenario))
SELECT scenario, hydro, energy, avg_cost,
       CAST(rank() OVER (ORDER BY avg_cost DESC NULLS LAST) AS INTEGER) AS rank
FROM costs
