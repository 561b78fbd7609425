-- Generator attributes with the name cleaned and nine decimal-comma columns parsed.
SELECT id, replace(CenName, ' ', '') AS CenName, type, CASE WHEN regexp_full_match(replace(regexp_replace(CVar, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(CVar, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS CVar, CASE WHEN regexp_full_match(replace(regexp_replace(efficiency, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(efficiency, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS efficiency,
       bus_id, serie_hidro_gen, serie_hidro_ver, CASE WHEN regexp_full_match(replace(regexp_replace(min_power, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(min_power, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS min_power, CASE WHEN regexp_full_match(replace(regexp_replace(max_power, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(max_power, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS max_power,
       CASE WHEN regexp_full_match(replace(regexp_replace(VembIn, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(VembIn, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS VembIn, CASE WHEN regexp_full_match(replace(regexp_replace(VembFin, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(VembFin, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS VembFin, CASE WHEN regexp_full_match(replace(regexp_replace(VembMin, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(VembMin, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS VembMin,
       CASE WHEN regexp_full_match(replace(regexp_replace(VembMax, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(VembMax, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS VembMax, CASE WHEN regexp_full_match(replace(regexp_replace(cotaMinima, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(cotaMinima, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS cotaMinima
FROM centralesinfo
