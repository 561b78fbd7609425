-- uses: line_series
SELECT * FROM (
  SELECT s.scenario, s.id, s.time, s.flow,
         CASE WHEN s.flow > 0 THEN l.ab WHEN s.flow < 0 THEN l.ba END AS flow_limit,
         abs(s.flow) - CASE WHEN s.flow > 0 THEN l.ab WHEN s.flow < 0 THEN l.ba END AS excess
  FROM line_series s
  JOIN (SELECT id,
               CASE WHEN regexp_full_match(replace(trim(max_flow_a_b), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
                    THEN CAST(replace(trim(max_flow_a_b), ',', '.') AS DOUBLE) END AS ab,
               CASE WHEN regexp_full_match(replace(trim(max_flow_b_a), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
                    THEN CAST(replace(trim(max_flow_b_a), ',', '.') AS DOUBLE) END AS ba
        FROM linesinfo) l ON l.id = s.id
  WHERE s.flow IS NOT NULL)
WHERE flow_limit IS NOT NULL AND excess > 0
