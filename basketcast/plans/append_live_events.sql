-- Distinct valid feed rows with the UTC day of their ts.
SELECT *, CAST(to_timestamp(ts) AS DATE) AS day FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders'))
