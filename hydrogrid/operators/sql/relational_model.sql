-- Rows written to each dynamic table.
SELECT 'bar_dynamic' AS table_name, count(*) AS row_count
FROM plpbar p JOIN ubibar u ON replace(u.BARRA, ' ', '') = replace(p.BarName, ' ', '')
UNION ALL
SELECT 'cen_dynamic', count(*) FROM plpcen p JOIN centrales c ON c.cen_name = replace(p.CenName, ' ', '')
UNION ALL
SELECT 'lin_dynamic', count(*) FROM plplin p JOIN lineas l ON l.LinName = replace(p.LinName, ' ', '')
