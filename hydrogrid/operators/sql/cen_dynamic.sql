-- Generator results x generator key catalog (catalog names as stored).
SELECT c.cen_id, replace(p.Hidro, ' ', '') AS hydro, p.time, p.CenPgen, p.CenCVar, p.CenQgen
FROM plpcen p JOIN centrales c ON c.cen_name = replace(p.CenName, ' ', '')
ORDER BY hydro, cen_id, time
