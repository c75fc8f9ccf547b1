-- Events per split and stored type value (null its own group), flagging the exact valid types.
WITH s AS (SELECT 'train' AS split, * FROM (SELECT DISTINCT session, events FROM train_sessions)
           UNION ALL SELECT 'test' AS split, * FROM (SELECT DISTINCT session, events FROM test_sessions)),
ev AS (SELECT split, unnest(events) AS e FROM s)
SELECT split, e.type AS type, count(*) AS n, coalesce(e.type IN ('clicks', 'carts', 'orders'), false) AS valid
FROM ev GROUP BY 1, 2
