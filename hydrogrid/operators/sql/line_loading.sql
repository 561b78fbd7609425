-- uses: line_series
SELECT scenario, id, time, flow, capacity,
       CASE WHEN capacity <> 0 THEN abs(flow) / capacity END AS loading
FROM line_series
