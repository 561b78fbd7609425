-- Missing measure values per result table, hydrology and measure column.
WITH cells AS (
  SELECT 'plpbar' AS table_name, replace(Hidro, ' ', '') AS hydro, u.k AS column_name, u.v IS NULL AS missing
  FROM plpbar, unnest([{'k': 'CMgBar', 'v': CMgBar}, {'k': 'DemBarP', 'v': DemBarP}, {'k': 'DemBarE', 'v': DemBarE},
       {'k': 'PerBarP', 'v': PerBarP}, {'k': 'PerBarE', 'v': PerBarE}, {'k': 'BarRetP', 'v': BarRetP},
       {'k': 'BarRetE', 'v': BarRetE}]) AS t(u)
  UNION ALL
  SELECT 'plpcen', replace(Hidro, ' ', ''), u.k, u.v IS NULL
  FROM plpcen, unnest([{'k': 'CenQgen', 'v': CenQgen}, {'k': 'CenPgen', 'v': CenPgen}, {'k': 'CenEgen', 'v': CenEgen},
       {'k': 'CenInyP', 'v': CenInyP}, {'k': 'CenInyE', 'v': CenInyE}, {'k': 'CenRen', 'v': CenRen},
       {'k': 'CenCVar', 'v': CenCVar}, {'k': 'CenCostOp', 'v': CenCostOp}, {'k': 'CenPMax', 'v': CenPMax}]) AS t(u)
  UNION ALL
  SELECT 'plplin', replace(Hidro, ' ', ''), u.k, u.v IS NULL
  FROM plplin, unnest([{'k': 'LinFluP', 'v': LinFluP}, {'k': 'LinFluE', 'v': LinFluE}, {'k': 'capacity', 'v': capacity},
       {'k': 'LinUso', 'v': LinUso}, {'k': 'LinPerP', 'v': LinPerP}, {'k': 'LinPerE', 'v': LinPerE},
       {'k': 'LinPer2P', 'v': LinPer2P}, {'k': 'LinPer2E', 'v': LinPer2E}, {'k': 'LinITP', 'v': LinITP},
       {'k': 'LinITE', 'v': LinITE}]) AS t(u))
SELECT table_name, hydro, column_name, count(*) FILTER (WHERE missing) AS nulls, count(*) AS rows
FROM cells GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE missing) > 0
