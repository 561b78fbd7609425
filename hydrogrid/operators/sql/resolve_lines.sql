-- Result line names matched to the line catalog by cleaned name.
SELECT n.name, l.id, l.bus_a, l.bus_b, CASE WHEN regexp_full_match(replace(regexp_replace(l.max_flow_a_b, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(l.max_flow_a_b, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS max_flow_a_b,
       CASE WHEN regexp_full_match(replace(regexp_replace(l.max_flow_b_a, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(l.max_flow_b_a, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS max_flow_b_a, l.voltage, CASE WHEN regexp_full_match(replace(regexp_replace(l.r, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(l.r, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS r, CASE WHEN regexp_full_match(replace(regexp_replace(l.x, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(l.x, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS x, l.segments
FROM (SELECT DISTINCT replace(LinName, ' ', '') AS name FROM plplin) n
JOIN linesinfo l ON replace(l.LinName, ' ', '') = n.name
