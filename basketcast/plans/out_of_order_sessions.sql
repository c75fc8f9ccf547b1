-- Sessions with at least one consecutive pair whose second ts is smaller than the first.
WITH s AS (SELECT 'train' AS split, * FROM (SELECT DISTINCT session, events FROM train_sessions)
           UNION ALL SELECT 'test' AS split, * FROM (SELECT DISTINCT session, events FROM test_sessions)),
ev AS (SELECT split, session, generate_subscripts(events, 1) AS pos, unnest(events).ts AS ts FROM s),
p AS (SELECT split, session, ts, lag(ts) OVER (PARTITION BY split, session ORDER BY pos) AS prev FROM ev)
SELECT split, session, count(*) AS n_events, count(*) FILTER (WHERE ts < prev) AS n_inversions
FROM p GROUP BY 1, 2 HAVING count(*) FILTER (WHERE ts < prev) > 0
