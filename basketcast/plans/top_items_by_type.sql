-- The 20 most clicked, carted and ordered training items.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT unnest(events) AS e FROM s),
c AS (SELECT e.type AS type, e.aid AS aid, count(*) AS n FROM ev
      WHERE e.type IN ('clicks', 'carts', 'orders') AND e.aid IS NOT NULL GROUP BY 1, 2)
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY n DESC, aid) AS INTEGER) AS rank, aid, n
FROM c QUALIFY rank <= 20
