-- Per scenario, bus and block 1..T: the latest written row, named by the bus's first row.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
names AS (SELECT id, arg_min(replace(BarName, ' ', ''), src_pos) AS name FROM plpbar GROUP BY id),
latest AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, time, CMgBar, DemBarE, DemBarP, BarRetP
  FROM plpbar
  WHERE time BETWEEN 1 AND (SELECT max(time) FROM plplin)
  QUALIFY row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id, time ORDER BY src_pos DESC) = 1)
SELECT s.scenario, l.id, l.time, n.name, l.CMgBar AS marginal_cost, l.CMgBar AS value,
       l.DemBarE, l.DemBarP, l.BarRetP
FROM latest l JOIN scen s USING (hydro) JOIN names n USING (id)
