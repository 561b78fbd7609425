-- uses: unmatched_catalog_names
WITH lost AS (
  SELECT entity, name, rows, lower(nfc_normalize(regexp_replace(name, '[\s\x{85}\p{Z}]', '', 'g'))) AS alike
  FROM unmatched_catalog_names WHERE side = 'results'),
entries AS (
  SELECT 'bus' AS entity, ID AS catalog_id, BARRA AS catalog_name FROM ubibar
  UNION SELECT 'generator', cen_id, cen_name FROM centrales
  UNION SELECT 'line', lin_id, LinName FROM lineas)
SELECT l.entity, l.name, e.catalog_id, e.catalog_name, l.rows AS result_rows
FROM lost l JOIN entries e ON l.entity = e.entity AND l.alike <> ''
  AND l.alike = lower(nfc_normalize(regexp_replace(e.catalog_name, '[\s\x{85}\p{Z}]', '', 'g')))
