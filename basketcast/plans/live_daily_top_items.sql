-- Each UTC day's 20 items with most distinct valid rows, ties by ascending id.
WITH c AS (SELECT CAST(to_timestamp(ts) AS DATE) AS day, aid, count(*) AS n FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders')) GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, aid) AS INTEGER) AS rank, aid, n
FROM c QUALIFY rank <= 20
