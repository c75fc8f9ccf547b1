-- Consecutive clicks of each training session's click-only sequence, both directions, 50 per item.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
c AS (SELECT session, pos, e.aid AS aid FROM ev WHERE e.type = 'clicks'),
p AS (SELECT aid AS a, lead(aid) OVER (PARTITION BY session ORDER BY pos) AS b FROM c),
d AS (SELECT a AS aid, b AS neighbor FROM p WHERE a <> b
      UNION ALL SELECT b AS aid, a AS neighbor FROM p WHERE a <> b),
w AS (SELECT aid, neighbor, count(*) AS weight FROM d GROUP BY 1, 2)
SELECT aid, neighbor, weight FROM w
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY weight DESC, neighbor) <= 50
