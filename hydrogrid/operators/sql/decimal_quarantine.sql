-- Malformed decimal-comma values of the attribute catalogs.
WITH cells AS (
  SELECT 'ubibar' AS table_name, ID AS row_id, c.k AS column_name, c.v AS raw
  FROM ubibar, unnest([{'k': 'LATITUD', 'v': LATITUD}, {'k': 'LONGITUD', 'v': LONGITUD}]) AS t(c)
  UNION ALL
  SELECT 'centralesinfo', id, c.k, c.v
  FROM centralesinfo, unnest([{'k': 'CVar', 'v': CVar}, {'k': 'efficiency', 'v': efficiency},
       {'k': 'min_power', 'v': min_power}, {'k': 'max_power', 'v': max_power},
       {'k': 'VembIn', 'v': VembIn}, {'k': 'VembFin', 'v': VembFin}, {'k': 'VembMin', 'v': VembMin},
       {'k': 'VembMax', 'v': VembMax}, {'k': 'cotaMinima', 'v': cotaMinima}]) AS t(c)
  UNION ALL
  SELECT 'linesinfo', id, c.k, c.v
  FROM linesinfo, unnest([{'k': 'max_flow_a_b', 'v': max_flow_a_b}, {'k': 'max_flow_b_a', 'v': max_flow_b_a},
       {'k': 'r', 'v': r}, {'k': 'x', 'v': x}]) AS t(c))
SELECT table_name, row_id, column_name, raw, count(*) AS n FROM cells
WHERE raw IS NOT NULL AND regexp_replace(raw, '\s', '', 'g') <> ''
  AND NOT regexp_full_match(replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
GROUP BY 1, 2, 3, 4
