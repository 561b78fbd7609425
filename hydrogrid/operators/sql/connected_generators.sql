-- Generators whose first row names a real bus.
SELECT id, f.n AS name, f.b AS bus_id
FROM (SELECT id, arg_min({'n': replace(CenName, ' ', ''), 'b': bus_id}, src_pos) AS f FROM plpcen GROUP BY id)
WHERE f.b IS NOT NULL AND f.b <> 0
