-- The 50 items with most training events, ties by ascending id.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT unnest(events) AS e FROM s),
pop AS (SELECT e.aid AS aid, count(*) AS n FROM ev WHERE e.aid IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, aid) AS INTEGER) AS rank, aid, n FROM pop QUALIFY rank <= 50
