-- uses: bus_series, connected_generators
-- Energy injected and withdrawn at each bus, valued at its cost block by block.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
made AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, time, CenInyE FROM plpcen
  QUALIFY row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id, time ORDER BY src_pos DESC) = 1),
injected AS (
  SELECT s.scenario, g.bus_id AS id, m.time, sum(m.CenInyE) AS energy
  FROM made m JOIN scen s USING (hydro) JOIN connected_generators g ON g.id = m.id GROUP BY 1, 2, 3),
used AS (
  SELECT s.scenario, b.id, b.time, b.BarRetE AS energy
  FROM plpbar b JOIN scen s ON s.hydro = replace(b.Hidro, ' ', '')
  QUALIFY row_number() OVER (PARTITION BY s.scenario, b.id, b.time ORDER BY b.src_pos DESC) = 1)
SELECT p.scenario, p.id, p.name, coalesce(sum(i.energy), 0) AS injected_mwh,
       coalesce(sum(i.energy * p.marginal_cost), 0) AS injection_usd, coalesce(sum(u.energy), 0) AS withdrawn_mwh,
       coalesce(sum(u.energy * p.marginal_cost), 0) AS withdrawal_usd,
       coalesce(sum(u.energy * p.marginal_cost), 0) - coalesce(sum(i.energy * p.marginal_cost), 0) AS balance_usd
FROM bus_series p
LEFT JOIN injected i ON i.scenario = p.scenario AND i.id = p.id AND i.time = p.time
LEFT JOIN used u ON u.scenario = p.scenario AND u.id = p.id AND u.time = p.time
WHERE p.marginal_cost IS NOT NULL GROUP BY p.scenario, p.id, p.name
