-- Events and distinct sessions per split, UTC day and exact type.
WITH s AS (SELECT 'train' AS split, * FROM (SELECT DISTINCT session, events FROM train_sessions)
           UNION ALL SELECT 'test' AS split, * FROM (SELECT DISTINCT session, events FROM test_sessions)),
ev AS (SELECT split, session, unnest(events) AS e FROM s)
SELECT split, CAST(to_timestamp(e.ts) AS DATE) AS day, e.type AS type, count(*) AS events, count(DISTINCT session) AS sessions
FROM ev WHERE e.type IN ('clicks', 'carts', 'orders') GROUP BY 1, 2, 3
