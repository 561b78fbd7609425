-- Generator results with the label and name cleaned and six measures dropped.
SELECT replace(Hidro, ' ', '') AS Hidro, time, TipoEtapa, id, replace(CenName, ' ', '') AS CenName, tipo,
       bus_id, BarName, CenQgen, CenPgen, CenCVar, src_pos
FROM plpcen
