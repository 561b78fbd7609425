-- Distinct bus, generator and line tuples of the results.
SELECT 'bus' AS entity, count(*) AS n FROM (SELECT DISTINCT id, replace(BarName, ' ', '') FROM plpbar)
UNION ALL
SELECT 'generator', count(*) FROM (SELECT DISTINCT id, replace(CenName, ' ', ''), bus_id FROM plpcen)
UNION ALL
SELECT 'line', count(*) FROM (SELECT DISTINCT id, replace(LinName, ' ', ''), bus_a, bus_b FROM plplin)
