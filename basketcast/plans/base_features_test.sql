-- Eight base features of the stored test candidates from test-log histories and the stored click matrix.
WITH
cands AS (SELECT session, candidate, coalesce(max(score), 0.0) AS base_score
          FROM candidate_files GROUP BY 1, 2),
m AS (SELECT CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor, max(weight) AS weight
      FROM stored_covis
      WHERE kind = 'clicks' AND weight IS NOT NULL
        AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
      GROUP BY 1, 2),
t AS (SELECT DISTINCT session, events FROM test_sessions),
h AS (SELECT session, generate_subscripts(events, 1) AS pos, unnest(events).aid AS aid, unnest(events).ts AS ts FROM t),
st AS (SELECT session, count(*) AS n, max(ts) AS max_ts, min(ts) AS min_ts, max_by(aid, pos) AS last_aid,
              max(pos) AS last_pos FROM h GROUP BY 1),
x AS (SELECT c.session, c.candidate, h.pos, h.aid, h.ts, st.n, st.max_ts, st.last_pos,
             coalesce(m.weight, 0.0) AS s, exp(-0.001 * (st.max_ts - h.ts)) AS d
      FROM cands c JOIN st USING (session) JOIN h USING (session)
      LEFT JOIN m ON m.aid = h.aid AND m.neighbor = c.candidate)
SELECT x.session, x.candidate, any_value(c.base_score) AS base_score,
       max(s) AS co_max, sum(s) / any_value(n) AS co_mean, sum(s) AS co_sum,
       max(s * d) AS co_max_weighted, sum(s * d) / any_value(n) AS co_mean_weighted, sum(s * d) AS co_sum_weighted,
       any_value(n) AS session_len
FROM x JOIN cands c USING (session, candidate)
GROUP BY 1, 2
