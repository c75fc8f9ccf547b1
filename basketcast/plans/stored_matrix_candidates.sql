-- Candidates for training sessions with clicks from the stored three-kind matrix.
WITH m AS (SELECT kind, CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor,
             max(weight) AS weight
      FROM stored_covis
      WHERE kind IN ('clicks', 'cart', 'order') AND weight IS NOT NULL
        AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
      GROUP BY 1, 2, 3),
ps AS (SELECT DISTINCT session, events FROM train_sessions),
pe AS (SELECT unnest(events) AS e FROM ps),
pop AS (SELECT e.aid AS aid, count(*) AS n FROM pe WHERE e.aid IS NOT NULL GROUP BY 1),
top50 AS (SELECT aid, row_number() OVER (ORDER BY n DESC, aid) AS r FROM pop QUALIFY r <= 50),
t AS (SELECT DISTINCT session, events FROM train_sessions),
tev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM t),
tc AS (SELECT session, pos, e.aid AS aid FROM tev WHERE e.type = 'clicks'),
last20 AS (SELECT session, aid, row_number() OVER (PARTITION BY session ORDER BY pos DESC) AS rd,
                  count(*) OVER (PARTITION BY session) AS nclicks FROM tc QUALIFY rd <= 20),
jj AS (SELECT session, aid, least(nclicks, 20) - rd + 1 AS j FROM last20),
sc AS (SELECT jj.session, m.neighbor AS cand,
              sum(jj.j * CASE m.kind WHEN 'clicks' THEN 2 WHEN 'cart' THEN 3 ELSE 4 END * m.weight) / 40.0 AS score
       FROM jj JOIN m ON jj.aid = m.aid GROUP BY 1, 2),
ranked AS (SELECT session, cand, score,
                  row_number() OVER (PARTITION BY session ORDER BY score DESC, cand) AS r FROM sc),
ids AS (SELECT DISTINCT session FROM t WHERE len(list_filter(events, lambda e: e.type = 'clicks')) > 0)
SELECT session, cand AS candidate, CAST(score AS DOUBLE) AS score, 'co_vis' AS source FROM ranked WHERE r <= 50
UNION ALL
SELECT ids.session, top50.aid AS candidate, 0.0 AS score, 'popular' AS source FROM ids, top50
WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.session = ids.session AND sc.cand = top50.aid)
