-- Bus results x bus locations on the cleaned name, keyed by the location id.
SELECT u.ID AS bar_id, replace(p.Hidro, ' ', '') AS hydro, p.time, p.CMgBar AS marginal_cost,
       p.DemBarE, p.DemBarP, p.BarRetP
FROM plpbar p JOIN ubibar u ON replace(u.BARRA, ' ', '') = replace(p.BarName, ' ', '')
ORDER BY hydro, bar_id, time
