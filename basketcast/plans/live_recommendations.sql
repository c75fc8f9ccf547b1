-- Twenty items per live session from its last 20 clicks on the stored matrix, padded with training popularity.
WITH m AS (SELECT kind, CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor,
             max(weight) AS weight
      FROM stored_covis
      WHERE kind IN ('clicks', 'cart', 'order') AND weight IS NOT NULL
        AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
      GROUP BY 1, 2, 3),
ps AS (SELECT DISTINCT session, events FROM train_sessions),
pe AS (SELECT unnest(events) AS e FROM ps),
pop AS (SELECT e.aid AS aid, count(*) AS n FROM pe WHERE e.aid IS NOT NULL GROUP BY 1),
top50 AS (SELECT aid, row_number() OVER (ORDER BY n DESC, aid) AS r FROM pop QUALIFY r <= 50),
v AS (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events
      WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')),
tc AS (SELECT session, aid, row_number() OVER (PARTITION BY session ORDER BY ts DESC, sent_at DESC, aid DESC) AS rd,
              count(*) OVER (PARTITION BY session) AS nclicks FROM v WHERE type = 'clicks'),
jj AS (SELECT session, aid, least(nclicks, 20) - rd + 1 AS j FROM tc WHERE rd <= 20),
sc AS (SELECT jj.session, m.neighbor AS cand,
              sum(jj.j * CASE m.kind WHEN 'clicks' THEN 2 WHEN 'cart' THEN 3 ELSE 4 END * m.weight) / 40.0 AS score
       FROM jj JOIN m ON jj.aid = m.aid GROUP BY 1, 2),
top20 AS (SELECT session, cand, row_number() OVER (PARTITION BY session ORDER BY score DESC, cand) AS r
          FROM sc QUALIFY r <= 20),
lists AS (SELECT session, list(cand ORDER BY r) AS items FROM top20 GROUP BY 1),
poplist AS (SELECT list(aid ORDER BY r) AS p FROM top50),
filled AS (SELECT ids.session, coalesce(l.items, []) AS items
           FROM (SELECT DISTINCT session FROM v) ids LEFT JOIN lists l USING (session))
SELECT session, (items || list_filter(p, lambda x: NOT list_contains(items, x)))[1:20] AS items FROM filled, poplist
