-- Consecutive events of training sessions with at least two clicks, routed to click, cart and
-- order kinds; clicks both ways; 50 neighbours per kind and item.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
f AS (SELECT session, pos, e.aid AS aid, e.type AS type,
             count(*) FILTER (WHERE e.type = 'clicks') OVER (PARTITION BY session) AS nc FROM ev),
p AS (SELECT aid AS a, type AS ta, lead(aid) OVER w AS b, lead(type) OVER w AS tb
      FROM f WHERE nc >= 2 WINDOW w AS (PARTITION BY session ORDER BY pos)),
r AS (SELECT CASE WHEN ta = 'clicks' AND tb = 'clicks' THEN 'clicks'
                  WHEN ta = 'clicks' AND tb = 'carts' THEN 'cart'
                  WHEN ta = 'clicks' AND tb = 'orders' THEN 'order' END AS kind, a, b
      FROM p WHERE a <> b),
d AS (SELECT kind, a AS aid, b AS neighbor FROM r WHERE kind IS NOT NULL
      UNION ALL SELECT kind, b AS aid, a AS neighbor FROM r WHERE kind = 'clicks'),
w AS (SELECT kind, aid, neighbor, count(*) AS weight FROM d GROUP BY 1, 2, 3)
SELECT kind, aid, neighbor, weight FROM w
QUALIFY row_number() OVER (PARTITION BY kind, aid ORDER BY weight DESC, neighbor) <= 50
