-- Distinct sessions per split and list length; null or empty lists have length 0.
WITH s AS (SELECT 'train' AS split, * FROM (SELECT DISTINCT session, events FROM train_sessions)
           UNION ALL SELECT 'test' AS split, * FROM (SELECT DISTINCT session, events FROM test_sessions))
SELECT split, CAST(coalesce(len(events), 0) AS BIGINT) AS length, count(*) AS sessions FROM s GROUP BY 1, 2
