-- First occurrence of each item per session and exact type in train_futures, ordered by ts then
-- by first list position.
WITH f AS (SELECT DISTINCT session, events FROM train_futures),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM f),
g AS (SELECT session, e.type AS type, e.aid AS aid, min(e.ts) AS ts, min(pos) AS first_pos
      FROM ev WHERE e.type IN ('clicks', 'carts', 'orders') AND e.aid IS NOT NULL GROUP BY 1, 2, 3)
SELECT session, type, aid, ts,
       CAST(row_number() OVER (PARTITION BY session, type ORDER BY ts, first_pos) AS INTEGER) AS ord
FROM g
