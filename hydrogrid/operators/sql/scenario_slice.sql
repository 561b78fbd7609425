-- uses: bus_series
SELECT b.* FROM bus_series b
JOIN (SELECT replace(Hidro, ' ', '') AS hydro,
             CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
      FROM plpbar GROUP BY 1) s USING (scenario)
WHERE s.hydro = replace('Sim 1', ' ', '')
