-- Distinct unusable feed rows with the reason.
SELECT *, CASE WHEN aid IS NULL THEN 'null_aid' ELSE 'bad_type' END AS reason
FROM (SELECT DISTINCT session, aid, ts, type, sent_at FROM live_events
      WHERE aid IS NULL OR type IS NULL OR type NOT IN ('clicks', 'carts', 'orders'))
