-- Rows each registered view yields: every source row.
SELECT 'plpbar' AS view_name, count(*) AS row_count FROM plpbar
UNION ALL SELECT 'plpcen', count(*) FROM plpcen
UNION ALL SELECT 'plplin', count(*) FROM plplin
UNION ALL SELECT 'barras', count(*) FROM ubibar
UNION ALL SELECT 'centrales', count(*) FROM centrales
UNION ALL SELECT 'lineas', count(*) FROM lineas
