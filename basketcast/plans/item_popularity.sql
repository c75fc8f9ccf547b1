-- Events per training item, any type value; identical repeated session rows count once.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT unnest(events) AS e FROM s)
SELECT e.aid AS aid, count(*) AS n FROM ev WHERE e.aid IS NOT NULL GROUP BY 1
