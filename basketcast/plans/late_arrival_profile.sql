-- Distinct feed rows by how long after ts they were sent.
WITH r AS (SELECT DISTINCT * FROM live_events),
l AS (SELECT (epoch_us(sent_at) - ts * 1000000) / 1000000.0 AS lateness FROM r),
b AS (SELECT CASE WHEN lateness < 10 THEN 'under_10s' WHEN lateness < 600 THEN '10s_10m'
                  WHEN lateness < 21600 THEN '10m_6h' WHEN lateness < 86400 THEN '6h_1d' ELSE 'over_1d' END AS bucket FROM l)
SELECT bucket, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY 1
