-- Per kind of the stored matrix: edges, sources, max and mean degree, zero weights, reciprocal share.
WITH m AS (SELECT kind, CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor, max(weight) AS weight
           FROM stored_covis
           WHERE kind IN ('clicks', 'cart', 'order') AND weight IS NOT NULL
             AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
           GROUP BY 1, 2, 3),
f AS (SELECT m.*, EXISTS (SELECT 1 FROM m r WHERE r.kind = m.kind AND r.aid = m.neighbor AND r.neighbor = m.aid) AS rec FROM m),
deg AS (SELECT kind, aid, count(*) AS d FROM m GROUP BY 1, 2)
SELECT f.kind, count(*) AS edges, (SELECT count(*) FROM deg WHERE deg.kind = f.kind) AS sources,
       (SELECT max(d) FROM deg WHERE deg.kind = f.kind) AS max_degree,
       count(*) / (SELECT count(*) FROM deg WHERE deg.kind = f.kind) AS mean_degree,
       count(*) FILTER (WHERE weight = 0) AS zero_edges, avg(CASE WHEN rec THEN 1.0 ELSE 0.0 END) AS reciprocal_share
FROM f GROUP BY 1
