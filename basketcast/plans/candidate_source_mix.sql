-- Per stored candidate session: rows by source, missing scores, repeated rows, known test session.
WITH per AS (SELECT session, count(*) FILTER (WHERE source = 'co_vis') AS co_vis,
                    count(*) FILTER (WHERE source = 'popular') AS popular,
                    count(*) FILTER (WHERE source IS NULL OR source NOT IN ('co_vis', 'popular')) AS other,
                    count(*) FILTER (WHERE score IS NULL) AS missing_score,
                    count(*) - count(DISTINCT candidate) AS repeated
             FROM candidate_files GROUP BY 1)
SELECT per.*, per.session IN (SELECT session FROM test_sessions) AS known FROM per
