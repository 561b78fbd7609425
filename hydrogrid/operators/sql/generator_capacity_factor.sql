-- uses: generator_series
SELECT m.scenario, m.id, m.blocks, m.mean_mw, p.pmax,
       CASE WHEN p.pmax <> 0 THEN m.mean_mw / p.pmax END AS factor
FROM (SELECT scenario, id, count(*) AS blocks, avg(CenPgen) AS mean_mw
      FROM generator_series WHERE CenPgen IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN (SELECT id, CASE WHEN regexp_full_match(replace(trim(max_power), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
                           THEN CAST(replace(trim(max_power), ',', '.') AS DOUBLE) END AS pmax
           FROM centralesinfo) p ON p.id = m.id
