-- The y-th row of a bus in a scenario, in file order, labelled block y.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
names AS (SELECT id, arg_min(replace(BarName, ' ', ''), src_pos) AS name FROM plpbar GROUP BY id),
ranked AS (
  SELECT replace(Hidro, ' ', '') AS hydro, id, CMgBar, DemBarE, DemBarP, BarRetP,
         CAST(row_number() OVER (PARTITION BY replace(Hidro, ' ', ''), id ORDER BY src_pos) AS INTEGER) AS time
  FROM plpbar)
SELECT s.scenario, r.id, r.time, n.name, r.CMgBar AS marginal_cost, r.CMgBar AS value, r.DemBarE,
       r.DemBarP, r.BarRetP
FROM ranked r JOIN scen s USING (hydro) JOIN names n USING (id)
WHERE r.time <= (SELECT max(time) FROM plplin)
