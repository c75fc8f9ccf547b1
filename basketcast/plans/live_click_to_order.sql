-- Each live order with the latest click on its item in the same session, at most one day before it.
WITH v AS (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events
           WHERE aid IS NOT NULL AND type IN ('clicks', 'orders') AND epoch_us(sent_at) <= (ts + 21600) * 1000000)
SELECT o.session, o.aid, o.ts AS order_ts, o.sent_at, max(c.ts) AS click_ts, o.ts - max(c.ts) AS wait
FROM v o LEFT JOIN v c ON c.type = 'clicks' AND c.session = o.session AND c.aid = o.aid AND c.ts BETWEEN o.ts - 86400 AND o.ts
WHERE o.type = 'orders'
GROUP BY o.session, o.aid, o.ts, o.sent_at
