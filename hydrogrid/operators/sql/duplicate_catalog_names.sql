-- Catalog names held by two or more rows.
SELECT 'ubibar' AS catalog, replace(BARRA, ' ', '') AS name, count(*) AS rows, count(DISTINCT ID) AS ids
FROM ubibar WHERE BARRA IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'centrales', cen_name, count(*), count(DISTINCT cen_id) FROM centrales
WHERE cen_name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'lineas', LinName, count(*), count(DISTINCT lin_id) FROM lineas
WHERE LinName IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
