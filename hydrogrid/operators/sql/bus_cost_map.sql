-- uses: bus_series
SELECT u.ID AS bar_id, b.id, b.name, CASE WHEN regexp_full_match(replace(regexp_replace(u.LATITUD, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(u.LATITUD, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS latitud, CASE WHEN regexp_full_match(replace(regexp_replace(u.LONGITUD, '^\s+|\s+$', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(regexp_replace(u.LONGITUD, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS longitud,
       b.marginal_cost
FROM bus_series b
JOIN (SELECT replace(Hidro, ' ', '') AS hydro,
             CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
      FROM plpbar GROUP BY 1) s USING (scenario)
JOIN ubibar u ON replace(u.BARRA, ' ', '') = b.name
WHERE s.hydro = 'Sim1' AND b.time = 1
