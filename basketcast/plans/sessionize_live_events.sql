-- One row per live session: its distinct valid rows ordered by ts, sent_at, aid, type.
SELECT session, list({'aid': aid, 'ts': ts, 'type': type} ORDER BY ts, sent_at, aid, type) AS events
FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1
