-- The blended recommender on the first-generation matrix: only pairs starting below index n_clicks - 1, click then carts counted as order.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
f AS (SELECT session, pos, e.aid AS aid, e.type AS type,
             count(*) FILTER (WHERE e.type = 'clicks') OVER (PARTITION BY session) AS nc FROM ev),
p AS (SELECT pos, nc, aid AS a, type AS ta, lead(aid) OVER w AS b, lead(type) OVER w AS tb
      FROM f WHERE nc >= 2 WINDOW w AS (PARTITION BY session ORDER BY pos)),
r AS (SELECT CASE WHEN ta = 'clicks' AND tb = 'clicks' THEN 'clicks'
                  WHEN ta = 'clicks' AND tb = 'carts' THEN 'order'
                  WHEN ta = 'clicks' AND tb = 'orders' THEN 'order' END AS kind, a, b
      FROM p WHERE a <> b AND pos < nc),
d AS (SELECT kind, a AS aid, b AS neighbor FROM r WHERE kind IS NOT NULL
      UNION ALL SELECT kind, b AS aid, a AS neighbor FROM r WHERE kind = 'clicks'),
w AS (SELECT kind, aid, neighbor, count(*) AS weight FROM d GROUP BY 1, 2, 3),
m AS (SELECT kind, aid, neighbor, weight FROM w
      QUALIFY row_number() OVER (PARTITION BY kind, aid ORDER BY weight DESC, neighbor) <= 50),
ps AS (SELECT DISTINCT session, events FROM train_sessions),
pe AS (SELECT unnest(events) AS e FROM ps),
pop AS (SELECT e.aid AS aid, count(*) AS n FROM pe WHERE e.aid IS NOT NULL GROUP BY 1),
top50 AS (SELECT aid, row_number() OVER (ORDER BY n DESC, aid) AS r FROM pop QUALIFY r <= 50),
t AS (SELECT DISTINCT session, events FROM test_sessions),
tev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM t),
tc AS (SELECT session, pos, e.aid AS aid FROM tev WHERE e.type = 'clicks'),
last20 AS (SELECT session, aid, row_number() OVER (PARTITION BY session ORDER BY pos DESC) AS rd,
                  count(*) OVER (PARTITION BY session) AS nclicks FROM tc QUALIFY rd <= 20),
jj AS (SELECT session, aid, least(nclicks, 20) - rd + 1 AS j FROM last20),
sc AS (SELECT jj.session, m.neighbor AS cand,
              sum(jj.j * CASE m.kind WHEN 'clicks' THEN 2 WHEN 'cart' THEN 3 ELSE 4 END * m.weight) / 40.0 AS score
       FROM jj JOIN m ON jj.aid = m.aid GROUP BY 1, 2),
top20 AS (SELECT session, cand, row_number() OVER (PARTITION BY session ORDER BY score DESC, cand) AS r
          FROM sc QUALIFY r <= 20),
lists AS (SELECT session, list(cand ORDER BY r) AS items FROM top20 GROUP BY 1),
poplist AS (SELECT list(aid ORDER BY r) AS p FROM top50),
filled AS (SELECT ids.session, coalesce(l.items, []) AS items
           FROM (SELECT DISTINCT session FROM t) ids LEFT JOIN lists l USING (session)),
padded AS (SELECT session, (items || list_filter(p, lambda x: NOT list_contains(items, x)))[1:20] AS items
           FROM filled, poplist),
types AS (SELECT unnest(['clicks', 'carts', 'orders']) AS type)
SELECT CAST(session AS VARCHAR) || '_' || type AS session_type, array_to_string(items, ' ') AS labels
FROM padded, types
