-- Bus locations with the name cleaned and coordinates parsed.
SELECT ID AS id, replace(BARRA, ' ', '') AS BarName, CASE WHEN regexp_full_match(replace(regexp_replace(LATITUD, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(LATITUD, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS latitud, CASE WHEN regexp_full_match(replace(regexp_replace(LONGITUD, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(LONGITUD, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS longitud
FROM ubibar
