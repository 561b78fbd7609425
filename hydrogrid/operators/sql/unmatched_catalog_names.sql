-- Names on one side of a relational join that the other side lacks.
WITH pairs AS (
  SELECT 'bus' AS entity, 'results' AS side, replace(BarName, ' ', '') AS name FROM plpbar
  UNION ALL SELECT 'bus', 'catalog', replace(BARRA, ' ', '') FROM ubibar
  UNION ALL SELECT 'generator', 'results', replace(CenName, ' ', '') FROM plpcen
  UNION ALL SELECT 'generator', 'catalog', cen_name FROM centrales
  UNION ALL SELECT 'line', 'results', replace(LinName, ' ', '') FROM plplin
  UNION ALL SELECT 'line', 'catalog', LinName FROM lineas),
counted AS (SELECT entity, side, name, count(*) AS rows FROM pairs WHERE name IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.entity, c.side, c.name, c.rows FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM counted o WHERE o.entity = c.entity AND o.side <> c.side AND o.name = c.name)
