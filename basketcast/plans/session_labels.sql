-- Per distinct training session, the distinct later items of each type with their first ts,
-- ordered by that ts and then by first list position; empty lists where there are none.
WITH f AS (SELECT DISTINCT session, events FROM train_futures),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM f),
g AS (SELECT session, e.type AS type, e.aid AS aid, min(e.ts) AS ts, min(pos) AS first_pos
      FROM ev WHERE e.type IN ('clicks', 'carts', 'orders') AND e.aid IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT session,
             list({'aid': aid, 'ts': ts} ORDER BY ts, first_pos) FILTER (WHERE type = 'clicks') AS clicks,
             list({'aid': aid, 'ts': ts} ORDER BY ts, first_pos) FILTER (WHERE type = 'carts') AS carts,
             list({'aid': aid, 'ts': ts} ORDER BY ts, first_pos) FILTER (WHERE type = 'orders') AS orders
      FROM g GROUP BY 1)
SELECT ids.session,
       {'clicks': coalesce(l.clicks, []), 'carts': coalesce(l.carts, []), 'orders': coalesce(l.orders, [])} AS labels
FROM (SELECT DISTINCT session FROM train_sessions) ids LEFT JOIN l USING (session)
