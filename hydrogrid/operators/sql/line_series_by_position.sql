-- The y-th row of a line in a scenario, in file order, labelled block y; bus b is the b-th of the bus index.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
lines AS (
  SELECT id, bus_a, bus_b FROM linesinfo
  WHERE replace(LinName, ' ', '') IN (SELECT replace(LinName, ' ', '') FROM plplin)),
buses AS (
  SELECT row_number() OVER (ORDER BY min(src_pos)) AS number, replace(BarName, ' ', '') AS name
  FROM plpbar GROUP BY id, replace(BarName, ' ', '')),
ranked AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, LinFluP, capacity,
         CAST(row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id ORDER BY src_pos) AS INTEGER) AS time
  FROM plplin)
SELECT s.scenario, r.id, r.time, a.name || '->' || b.name AS name, l.bus_a, l.bus_b, r.LinFluP AS flow,
       r.LinFluP AS value, r.capacity
FROM ranked r JOIN scen s USING (hydro) JOIN lines l USING (id)
LEFT JOIN buses a ON a.number = l.bus_a LEFT JOIN buses b ON b.number = l.bus_b
WHERE r.time <= (SELECT max(time) FROM plplin)
