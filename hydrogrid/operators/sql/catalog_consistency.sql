-- Generators whose bus and lines whose endpoints differ between results and catalog.
WITH g AS (SELECT id, arg_min({'b': bus_id}, src_pos).b AS rv FROM plpcen GROUP BY id),
l AS (SELECT id, arg_min({'a': bus_a, 'b': bus_b}, src_pos) AS f FROM plplin GROUP BY id)
SELECT 'generator' AS entity, g.id, 'bus_id' AS field, g.rv AS result_value, c.bus_id AS catalog_value
FROM g JOIN centralesinfo c ON c.id = g.id WHERE g.rv IS DISTINCT FROM c.bus_id
UNION ALL
SELECT 'line', l.id,
       CASE WHEN l.f.a IS NOT DISTINCT FROM c.bus_b AND l.f.b IS NOT DISTINCT FROM c.bus_a
            THEN 'reversed' ELSE 'endpoints' END,
       l.f.a, c.bus_a
FROM l JOIN linesinfo c ON c.id = l.id
WHERE NOT (l.f.a IS NOT DISTINCT FROM c.bus_a AND l.f.b IS NOT DISTINCT FROM c.bus_b)
