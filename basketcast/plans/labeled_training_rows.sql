-- Base training features with 0/1 targets: the candidate is among the session's later items of that type.
WITH s AS (SELECT DISTINCT session, events FROM train_sessions),
ev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM s),
f AS (SELECT session, pos, e.aid AS aid, e.type AS type,
             count(*) FILTER (WHERE e.type = 'clicks') OVER (PARTITION BY session) AS nc FROM ev),
p AS (SELECT pos, nc, aid AS a, type AS ta, lead(aid) OVER w AS b, lead(type) OVER w AS tb
      FROM f WHERE nc >= 2 WINDOW w AS (PARTITION BY session ORDER BY pos)),
r AS (SELECT CASE WHEN ta = 'clicks' AND tb = 'clicks' THEN 'clicks'
                  WHEN ta = 'clicks' AND tb = 'carts' THEN 'cart'
                  WHEN ta = 'clicks' AND tb = 'orders' THEN 'order' END AS kind, a, b
      FROM p WHERE a <> b),
d AS (SELECT kind, a AS aid, b AS neighbor FROM r WHERE kind IS NOT NULL
      UNION ALL SELECT kind, b AS aid, a AS neighbor FROM r WHERE kind = 'clicks'),
w AS (SELECT kind, aid, neighbor, count(*) AS weight FROM d GROUP BY 1, 2, 3),
m AS (SELECT kind, aid, neighbor, weight FROM w
      QUALIFY row_number() OVER (PARTITION BY kind, aid ORDER BY weight DESC, neighbor) <= 50),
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
ids AS (SELECT DISTINCT session FROM t),
cands AS (SELECT session, cand AS candidate, CAST(score AS DOUBLE) AS score, 'co_vis' AS source FROM ranked WHERE r <= 50
UNION ALL
SELECT ids.session, top50.aid AS candidate, 0.0 AS score, 'popular' AS source FROM ids, top50
WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.session = ids.session AND sc.cand = top50.aid)),
mc AS (SELECT aid, neighbor, CAST(weight AS DOUBLE) AS weight FROM m WHERE kind = 'clicks'),
h AS (SELECT session, pos, e.aid AS aid, e.ts AS ts FROM ev),
st AS (SELECT session, count(*) AS n, max(ts) AS max_ts FROM h GROUP BY 1),
x AS (SELECT c.session, c.candidate, c.score, st.n, coalesce(mc.weight, 0.0) AS s, exp(-0.001 * (st.max_ts - h.ts)) AS d
      FROM cands c JOIN st USING (session) JOIN h USING (session)
      LEFT JOIN mc ON mc.aid = h.aid AND mc.neighbor = c.candidate),
feats AS (SELECT session, candidate, CAST(any_value(score) AS DOUBLE) AS base_score,
       max(s) AS co_max, sum(s) / any_value(n) AS co_mean, sum(s) AS co_sum,
       max(s * d) AS co_max_weighted, sum(s * d) / any_value(n) AS co_mean_weighted, sum(s * d) AS co_sum_weighted,
       any_value(n) AS session_len
FROM x GROUP BY 1, 2),
fu AS (SELECT DISTINCT session, events FROM train_futures),
fev AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events) AS e FROM fu),
lab AS (SELECT session, e.type AS type, e.aid AS aid FROM fev
        WHERE e.type IN ('clicks', 'carts', 'orders') AND e.aid IS NOT NULL
          AND session IN (SELECT session FROM train_sessions)
        GROUP BY 1, 2, 3)
SELECT f.*,
       CAST(EXISTS (SELECT 1 FROM lab WHERE lab.session = f.session AND lab.aid = f.candidate AND lab.type = 'clicks') AS INTEGER) AS clicks_label,
       CAST(EXISTS (SELECT 1 FROM lab WHERE lab.session = f.session AND lab.aid = f.candidate AND lab.type = 'carts') AS INTEGER) AS carts_label,
       CAST(EXISTS (SELECT 1 FROM lab WHERE lab.session = f.session AND lab.aid = f.candidate AND lab.type = 'orders') AS INTEGER) AS orders_label
FROM feats f
