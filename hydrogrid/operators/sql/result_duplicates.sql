-- Result keys written more than once, with distinct versions and last position.
SELECT 'plpbar' AS table_name, replace(Hidro, ' ', '') AS hydro, id, time, count(*) AS n,
       count(DISTINCT {'a': Hidro, 'b': TipoEtapa, 'c': BarName, 'd': CMgBar, 'e': DemBarP,
                       'f': DemBarE, 'g': PerBarP, 'h': PerBarE, 'i': BarRetP, 'j': BarRetE}) AS variants,
       max(src_pos) AS last_pos
FROM plpbar GROUP BY 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'plpcen', replace(Hidro, ' ', ''), id, time, count(*),
       count(DISTINCT {'a': Hidro, 'b': TipoEtapa, 'c': CenName, 'd': tipo, 'e': bus_id, 'f': BarName,
                       'g': CenQgen, 'h': CenPgen, 'i': CenEgen, 'j': CenInyP, 'k': CenInyE,
                       'l': CenRen, 'm': CenCVar, 'n': CenCostOp, 'o': CenPMax}),
       max(src_pos)
FROM plpcen GROUP BY 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'plplin', replace(Hidro, ' ', ''), id, time, count(*),
       count(DISTINCT {'a': Hidro, 'b': TipoEtapa, 'c': LinName, 'd': bus_a, 'e': bus_b, 'f': LinFluP,
                       'g': LinFluE, 'h': capacity, 'i': LinUso, 'j': LinPerP, 'k': LinPerE,
                       'l': LinPer2P, 'm': LinPer2E, 'n': LinITP, 'o': LinITE}),
       max(src_pos)
FROM plplin GROUP BY 2, 3, 4 HAVING count(*) > 1
