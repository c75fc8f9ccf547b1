-- One row per stored (session, candidate): largest non-null score or 0, co_vis over popular.
SELECT session, candidate, coalesce(max(score), 0.0) AS score,
       CASE WHEN bool_or(source = 'co_vis') THEN 'co_vis' WHEN bool_or(source = 'popular') THEN 'popular' END AS source
FROM candidate_files GROUP BY 1, 2
