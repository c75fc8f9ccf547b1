-- The windowed matrices over the distinct valid live rows, sessions ordered by ts, sent_at, aid, type.
WITH s AS (SELECT session, list({'aid': aid, 'ts': ts, 'type': type} ORDER BY ts, sent_at, aid, type) AS events
           FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events
                 WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
o AS (SELECT session, e.aid AS aid, e.ts AS ts, e.type AS type,
             row_number() OVER (PARTITION BY session ORDER BY e.ts, pos) AS i FROM ev),
p AS (SELECT x.aid AS a, y.aid AS b, x.type AS ya, y.type AS yb, exp(-0.001 * greatest(1, y.ts - x.ts)) AS w
      FROM o x JOIN o y ON x.session = y.session AND y.i BETWEEN x.i + 1 AND x.i + 3),
r AS (SELECT CASE WHEN yb = 'clicks' THEN 'clicks' WHEN yb = 'carts' THEN 'cart' ELSE 'order' END AS kind, a, b, w
      FROM p WHERE a <> b AND ya = 'clicks' AND yb IN ('clicks', 'carts', 'orders')),
d AS (SELECT kind, a AS aid, b AS neighbor, w FROM r UNION ALL SELECT kind, b, a, w FROM r WHERE kind = 'clicks'),
g AS (SELECT kind, aid, neighbor, sum(w) AS weight FROM d GROUP BY 1, 2, 3)
SELECT kind, aid, neighbor, weight FROM g
QUALIFY row_number() OVER (PARTITION BY kind, aid ORDER BY weight DESC, neighbor) <= 50
