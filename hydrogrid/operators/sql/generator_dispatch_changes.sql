-- uses: generator_series
-- Blocks whose output differs from the block before by more than half the maximum power.
WITH limits AS (SELECT id, TRY_CAST(replace(max_power, ',', '.') AS DOUBLE) AS pmax FROM centralesinfo)
SELECT g.scenario, g.id, g.time, g.name, p.CenPgen AS previous_mw, g.CenPgen, g.CenPgen - p.CenPgen AS change,
       l.pmax, abs(g.CenPgen - p.CenPgen) / l.pmax AS change_share
FROM generator_series g
JOIN generator_series p ON p.scenario = g.scenario AND p.id = g.id AND p.time = g.time - 1
JOIN limits l ON l.id = g.id
WHERE l.pmax > 0 AND abs(g.CenPgen - p.CenPgen) > 0.5 * l.pmax
