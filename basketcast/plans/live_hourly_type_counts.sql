-- Distinct valid feed rows and sessions per UTC hour of ts and type.
SELECT to_timestamp(floor(ts / 3600) * 3600)::TIMESTAMP AS window_start, type, count(*) AS events, count(DISTINCT session) AS sessions
FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1, 2
