-- uses: line_series
-- Mean, least and greatest flow of each line and block over the hydrologies.
SELECT id, time, name, count(*) AS scenarios, avg(flow) AS mean_flow, min(flow) AS min_flow, max(flow) AS max_flow
FROM line_series WHERE flow IS NOT NULL GROUP BY id, time, name
