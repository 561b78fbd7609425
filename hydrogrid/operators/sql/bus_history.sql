-- uses: bus_series
SELECT b.scenario, s.hydro, b.time, b.name, b.marginal_cost, b.DemBarE, b.DemBarP, b.BarRetP
FROM bus_series b
JOIN (SELECT replace(Hidro, ' ', '') AS hydro,
             CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS scenario
      FROM plpbar GROUP BY 1) s USING (scenario)
WHERE b.id = 1
