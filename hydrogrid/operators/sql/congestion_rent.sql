-- uses: bus_series
-- Value that energy gains between the buses of each line, summed over the blocks where it is known.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
names AS (SELECT id, arg_min(replace(LinName, ' ', ''), src_pos) AS name FROM plplin GROUP BY id),
latest AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, time, LinFluE, bus_a, bus_b FROM plplin WHERE time >= 1
  QUALIFY row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id, time ORDER BY src_pos DESC) = 1),
rents AS (
  SELECT s.scenario, l.id, l.LinFluE * (b.marginal_cost - a.marginal_cost) AS rent
  FROM latest l JOIN scen s USING (hydro)
  JOIN bus_series a ON a.scenario = s.scenario AND a.id = l.bus_a AND a.time = l.time
  JOIN bus_series b ON b.scenario = s.scenario AND b.id = l.bus_b AND b.time = l.time)
SELECT r.scenario, r.id, n.name, count(r.rent) AS blocks, sum(r.rent) AS rent_usd
FROM rents r JOIN names n USING (id) WHERE r.rent IS NOT NULL GROUP BY r.scenario, r.id, n.name
