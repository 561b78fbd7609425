-- Line series named by the resolving catalog row's cleaned name.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
lines AS (
  SELECT id, bus_a, bus_b, replace(LinName, ' ', '') AS name FROM linesinfo
  WHERE replace(LinName, ' ', '') IN (SELECT replace(LinName, ' ', '') FROM plplin)),
latest AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, time, LinFluP, capacity
  FROM plplin
  WHERE time BETWEEN 1 AND (SELECT max(time) FROM plplin)
  QUALIFY row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id, time ORDER BY src_pos DESC) = 1)
SELECT s.scenario, l.id, l.time, k.name, k.bus_a, k.bus_b, l.LinFluP AS flow, l.LinFluP AS value, l.capacity
FROM latest l JOIN scen s USING (hydro) JOIN lines k USING (id)
