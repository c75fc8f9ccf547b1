-- Test items absent from every training event, with their test events and sessions.
WITH tr AS (SELECT DISTINCT unnest(events).aid AS aid FROM (SELECT DISTINCT session, events FROM train_sessions)),
te AS (SELECT session, unnest(events).aid AS aid FROM (SELECT DISTINCT session, events FROM test_sessions))
SELECT aid, count(*) AS events, count(DISTINCT session) AS sessions
FROM te WHERE aid IS NOT NULL AND aid NOT IN (SELECT aid FROM tr WHERE aid IS NOT NULL) GROUP BY 1
