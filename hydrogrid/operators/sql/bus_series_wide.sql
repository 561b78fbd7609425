-- Every bus result row with scenario, first-seen name and the cost copied twice.
WITH scen AS (
  SELECT replace(Hidro, ' ', '') AS hydro,
         CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
  FROM plpbar GROUP BY 1),
names AS (SELECT id, arg_min(replace(BarName, ' ', ''), src_pos) AS name FROM plpbar GROUP BY id)
SELECT s.scenario, replace(p.Hidro, ' ', '') AS Hidro, p.time, p.TipoEtapa, p.id,
       replace(p.BarName, ' ', '') AS BarName, p.CMgBar, p.DemBarP, p.DemBarE, p.PerBarP, p.PerBarE,
       p.BarRetP, p.BarRetE, n.name, p.CMgBar AS marginal_cost, p.CMgBar AS value
FROM plpbar p JOIN scen s ON s.hydro = replace(p.Hidro, ' ', '') JOIN names n ON n.id = p.id
