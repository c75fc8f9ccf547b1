-- Per kind: edges of the stored matrix and of a fresh windowed build, shared, added, dropped,
-- and the mean absolute weight change over shared edges.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
o AS (SELECT session, e.aid AS aid, e.ts AS ts, e.type AS type,
             row_number() OVER (PARTITION BY session ORDER BY e.ts, pos) AS i FROM ev),
p AS (SELECT x.aid AS a, y.aid AS b, x.type AS ya, y.type AS yb, exp(-0.001 * greatest(1, y.ts - x.ts)) AS w
      FROM o x JOIN o y ON x.session = y.session AND y.i BETWEEN x.i + 1 AND x.i + 3),
r AS (SELECT CASE WHEN yb = 'clicks' THEN 'clicks' WHEN yb = 'carts' THEN 'cart' ELSE 'order' END AS kind, a, b, w
      FROM p WHERE a <> b AND ya = 'clicks' AND yb IN ('clicks', 'carts', 'orders')),
d AS (SELECT kind, a AS aid, b AS neighbor, w FROM r UNION ALL SELECT kind, b, a, w FROM r WHERE kind = 'clicks'),
g AS (SELECT kind, aid, neighbor, sum(w) AS weight FROM d GROUP BY 1, 2, 3),
old AS (SELECT kind, CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor, max(weight) AS weight
        FROM stored_covis
        WHERE kind IN ('clicks', 'cart', 'order') AND weight IS NOT NULL
          AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
        GROUP BY 1, 2, 3),
new AS (SELECT kind, aid, neighbor, weight FROM g
        QUALIFY row_number() OVER (PARTITION BY kind, aid ORDER BY weight DESC, neighbor) <= 50),
j AS (SELECT coalesce(o.kind, n.kind) AS kind, o.weight AS w_old, n.weight AS w_new
      FROM old o FULL OUTER JOIN new n ON o.kind = n.kind AND o.aid = n.aid AND o.neighbor = n.neighbor)
SELECT kind, count(w_old) AS stored_edges, count(w_new) AS fresh_edges,
       count(*) FILTER (WHERE w_old IS NOT NULL AND w_new IS NOT NULL) AS shared_edges,
       count(*) FILTER (WHERE w_old IS NULL) AS added_edges, count(*) FILTER (WHERE w_new IS NULL) AS dropped_edges,
       avg(abs(w_new - w_old)) FILTER (WHERE w_old IS NOT NULL AND w_new IS NOT NULL) AS mean_abs_weight_change
FROM j GROUP BY 1
