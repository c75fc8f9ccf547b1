-- Valid live items that are no usable key of the stored matrix.
WITH known AS (SELECT CAST(trim(k) AS BIGINT) AS aid FROM (SELECT aid AS k FROM stored_covis UNION ALL SELECT neighbor FROM stored_covis)
               WHERE regexp_full_match(trim(k), '[0-9]+'))
SELECT aid, count(*) AS events, count(DISTINCT session) AS sessions FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders'))
WHERE aid NOT IN (SELECT aid FROM known) GROUP BY 1
