-- uses: line_series
SELECT id, any_value(name) AS name, count(*) AS rows, count(loading) AS rated,
       count(*) FILTER (WHERE loading >= 1) AS congested,
       CASE WHEN count(loading) > 0 THEN (count(*) FILTER (WHERE loading >= 1)) / count(loading) END AS share
FROM (SELECT id, name, CASE WHEN capacity <> 0 THEN abs(flow) / capacity END AS loading FROM line_series)
GROUP BY id
