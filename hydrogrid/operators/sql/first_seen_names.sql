-- One name per entity id: the cleaned name of its first row, and how many names it has.
SELECT 'bus' AS entity, id, arg_min(replace(BarName, ' ', ''), src_pos) AS name,
       count(DISTINCT replace(BarName, ' ', '')) AS names FROM plpbar GROUP BY id
UNION ALL
SELECT 'generator', id, arg_min(replace(CenName, ' ', ''), src_pos),
       count(DISTINCT replace(CenName, ' ', '')) FROM plpcen GROUP BY id
UNION ALL
SELECT 'line', id, arg_min(replace(LinName, ' ', ''), src_pos),
       count(DISTINCT replace(LinName, ' ', '')) FROM plplin GROUP BY id
