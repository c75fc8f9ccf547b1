-- Distinct valid feed rows per item and type.
SELECT aid, type, count(*) AS n FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1, 2
