-- Line attributes with the name cleaned and limits, resistance and reactance parsed.
SELECT id, replace(LinName, ' ', '') AS LinName, bus_a, bus_b, CASE WHEN regexp_full_match(replace(regexp_replace(max_flow_a_b, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(max_flow_a_b, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS max_flow_a_b,
       CASE WHEN regexp_full_match(replace(regexp_replace(max_flow_b_a, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(max_flow_b_a, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS max_flow_b_a, voltage, CASE WHEN regexp_full_match(replace(regexp_replace(r, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(r, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS r, CASE WHEN regexp_full_match(replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS x, segments
FROM linesinfo
