-- Per live session: counts by type, time span and distinct items over distinct valid rows.
SELECT session, count(*) AS n_events, count(*) FILTER (WHERE type = 'clicks') AS n_clicks,
       count(*) FILTER (WHERE type = 'carts') AS n_carts, count(*) FILTER (WHERE type = 'orders') AS n_orders,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration, count(DISTINCT aid) AS distinct_items
FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1
