-- Training events per exact type value (clicks, carts, orders) and item.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT unnest(events) AS e FROM s)
SELECT e.type AS type, e.aid AS aid, count(*) AS n
FROM ev WHERE e.type IN ('clicks', 'carts', 'orders') AND e.aid IS NOT NULL GROUP BY 1, 2
