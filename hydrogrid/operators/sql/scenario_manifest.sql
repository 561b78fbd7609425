-- The manifest document: the JSON list 1..H.
SELECT 'Scenarios/hydrologies.json' AS path,
       CAST(to_json(list_sort(list(scenario))) AS VARCHAR) AS body
FROM (SELECT row_number() OVER (ORDER BY min(src_pos)) AS scenario FROM plpbar GROUP BY replace(Hidro, ' ', ''))
