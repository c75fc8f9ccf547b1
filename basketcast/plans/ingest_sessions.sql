-- Every event of every distinct train and test session row with its 1-based list position.
WITH s AS (SELECT 'train' AS split, * FROM (SELECT DISTINCT session, events FROM train_sessions)
           UNION ALL SELECT 'test' AS split, * FROM (SELECT DISTINCT session, events FROM test_sessions))
SELECT split, session, CAST(pos AS INTEGER) AS pos, e.aid AS aid, e.ts AS ts, e.type AS type
FROM (SELECT split, session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s)
