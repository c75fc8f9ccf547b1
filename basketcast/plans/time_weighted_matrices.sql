-- Hyperbolically time-weighted matrices over time-ordered training sessions with two or more clicks.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
f AS (SELECT session, pos, e.aid AS aid, e.ts AS ts, e.type AS type,
             count(*) FILTER (WHERE e.type = 'clicks') OVER (PARTITION BY session) AS nc FROM ev),
k AS (SELECT * FROM f WHERE nc >= 2),
cp AS (SELECT aid AS a, ts AS ta, lead(aid) OVER w AS b, lead(ts) OVER w AS tb
       FROM k WHERE type = 'clicks' WINDOW w AS (PARTITION BY session ORDER BY ts, pos)),
fp AS (SELECT aid AS a, ts AS ta, type AS ya, lead(aid) OVER w AS b, lead(ts) OVER w AS tb, lead(type) OVER w AS yb
       FROM k WINDOW w AS (PARTITION BY session ORDER BY ts, pos)),
r AS (SELECT 'clicks' AS kind, a, b, 1.0 / (1.0 + greatest(1, tb - ta) / 600.0) AS w FROM cp WHERE a <> b
      UNION ALL
      SELECT CASE WHEN yb = 'carts' THEN 'cart' ELSE 'order' END AS kind, a, b, 1.0 / (1.0 + greatest(1, tb - ta) / 600.0) AS w
      FROM fp WHERE a <> b AND ya = 'clicks' AND yb IN ('carts', 'orders')),
d AS (SELECT kind, a AS aid, b AS neighbor, w FROM r UNION ALL SELECT kind, b, a, w FROM r WHERE kind = 'clicks'),
g AS (SELECT kind, aid, neighbor, sum(w) AS weight FROM d GROUP BY 1, 2, 3)
SELECT kind, aid, neighbor, weight FROM g
QUALIFY row_number() OVER (PARTITION BY kind, aid ORDER BY weight DESC, neighbor) <= 50
