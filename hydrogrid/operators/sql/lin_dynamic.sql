-- Line results x line key catalog (catalog names as stored).
SELECT l.lin_id, replace(p.Hidro, ' ', '') AS hydro, p.time, p.LinFluP, p.capacity
FROM plplin p JOIN lineas l ON l.LinName = replace(p.LinName, ' ', '')
ORDER BY hydro, lin_id, time
