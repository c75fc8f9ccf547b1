-- Seventeen extended features of the stored test candidates from the legacy session store.
WITH
cands AS (SELECT session, candidate, coalesce(max(score), 0.0) AS base_score
          FROM candidate_files GROUP BY 1, 2),
m AS (SELECT CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor, max(weight) AS weight
      FROM stored_covis
      WHERE kind = 'clicks' AND weight IS NOT NULL
        AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
      GROUP BY 1, 2),
ok AS (SELECT CAST(session AS BIGINT) AS session,
              try_cast(aids_json AS BIGINT[]) AS aids, try_cast(ts_json AS BIGINT[]) AS tss
       FROM session_store WHERE regexp_full_match(session, '[0-9]+') AND CAST(CAST(session AS BIGINT) AS VARCHAR) = session),
good AS (SELECT * FROM ok WHERE aids IS NOT NULL AND tss IS NOT NULL AND len(aids) = len(tss) AND len(aids) > 0
         AND NOT list_contains(list_transform(aids, lambda v: v IS NULL), true)
         AND NOT list_contains(list_transform(tss, lambda v: v IS NULL), true)),
h AS (SELECT session, generate_subscripts(aids, 1) AS pos, unnest(aids) AS aid, unnest(tss) AS ts FROM good),
st AS (SELECT session, count(*) AS n, max(ts) AS max_ts, min(ts) AS min_ts, max_by(aid, pos) AS last_aid,
              max(pos) AS last_pos FROM h GROUP BY 1),
x AS (SELECT c.session, c.candidate, h.pos, h.aid, h.ts, st.n, st.max_ts, st.last_pos,
             coalesce(m.weight, 0.0) AS s, exp(-0.001 * (st.max_ts - h.ts)) AS d
      FROM cands c JOIN st USING (session) JOIN h USING (session)
      LEFT JOIN m ON m.aid = h.aid AND m.neighbor = c.candidate)
SELECT x.session, x.candidate, any_value(c.base_score) AS base_score,
       max(s) AS co_max, sum(s) / any_value(n) AS co_mean, sum(s) AS co_sum,
       max(s * d) AS co_max_weighted, sum(s * d) / any_value(n) AS co_mean_weighted, sum(s * d) AS co_sum_weighted,
       any_value(n) AS session_len,
       any_value(x.max_ts) - min(x.ts) AS session_duration,
       CASE WHEN any_value(n) > 1 THEN (any_value(x.max_ts) - min(x.ts)) / (any_value(n) - 1) ELSE 0.0 END AS session_avg_interval,
       CAST(max(CASE WHEN x.aid = x.candidate THEN 1 ELSE 0 END) AS INTEGER) AS candidate_in_session,
       coalesce(max(CASE WHEN x.aid = x.candidate THEN x.ts END), 0) AS candidate_last_ts,
       CASE WHEN coalesce(max(CASE WHEN x.aid = x.candidate THEN x.ts END), 0) > 0
            THEN any_value(x.max_ts) - max(CASE WHEN x.aid = x.candidate THEN x.ts END) ELSE -1 END AS time_diff_last,
       CAST(coalesce(max(CASE WHEN x.pos = x.last_pos AND x.aid = x.candidate THEN 1 ELSE 0 END), 0) AS INTEGER) AS last_click_match,
       max(CASE WHEN x.pos = x.last_pos THEN s END) AS co_last,
       max(CASE WHEN x.pos = x.last_pos THEN s * d END) AS co_last_weighted,
       stddev_pop(s) AS co_std
FROM x JOIN cands c USING (session, candidate)
GROUP BY 1, 2
