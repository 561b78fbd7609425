-- Each plant's last downstream plant, links followed, and plants whose path passes through it.
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM centralesinfo),
n AS (SELECT count(*) AS k FROM ids),
link AS (
  SELECT id, serie_hidro_gen AS nxt FROM centralesinfo
  WHERE serie_hidro_gen IS NOT NULL AND serie_hidro_gen <> 0 AND serie_hidro_gen IN (SELECT id FROM ids)),
walk(start, node, depth) AS (
  SELECT id, id, 0 FROM ids
  UNION ALL
  SELECT w.start, l.nxt, w.depth + 1 FROM walk w JOIN link l ON l.id = w.node
  WHERE w.depth <= (SELECT k FROM n)),
ends AS (SELECT start, max(depth) AS d FROM walk GROUP BY start),
roots AS (
  SELECT e.start AS id,
         CASE WHEN e.d < (SELECT k FROM n) THEN w.node END AS root,
         CASE WHEN e.d < (SELECT k FROM n) THEN CAST(e.d AS INTEGER) END AS depth
  FROM ends e JOIN walk w ON w.start = e.start AND w.depth = e.d),
up AS (SELECT node AS id, count(DISTINCT start) AS upstream FROM walk WHERE start <> node GROUP BY node)
SELECT r.id, r.root, r.depth, coalesce(u.upstream, 0) AS upstream
FROM roots r LEFT JOIN up u USING (id)
