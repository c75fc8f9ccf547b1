-- The 50 items with most distinct valid feed rows.
WITH c AS (SELECT aid, count(*) AS n FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, aid) AS INTEGER) AS rank, aid, n FROM c QUALIFY rank <= 50
