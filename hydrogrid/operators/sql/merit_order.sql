-- uses: generator_series
SELECT scenario, time, id, CenCVar, CenPgen,
       CAST(row_number() OVER w AS INTEGER) AS merit,
       sum(CenPgen) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_mw
FROM generator_series WHERE CenCVar IS NOT NULL AND CenPgen IS NOT NULL
WINDOW w AS (PARTITION BY scenario, time ORDER BY CenCVar, id)
