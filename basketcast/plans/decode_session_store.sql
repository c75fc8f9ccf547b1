-- Events of decodable store rows: digit key, both JSON integer arrays present, equal and non-zero length.
WITH p AS (SELECT CAST(trim(session) AS BIGINT) AS session, try_cast(aids_json AS BIGINT[]) AS aids,
                  try_cast(ts_json AS BIGINT[]) AS tss
           FROM session_store WHERE regexp_full_match(trim(session), '[0-9]+')),
good AS (SELECT * FROM p WHERE aids IS NOT NULL AND tss IS NOT NULL AND len(aids) = len(tss) AND len(aids) > 0
         AND NOT list_contains(list_transform(aids, lambda v: v IS NULL), true)
         AND NOT list_contains(list_transform(tss, lambda v: v IS NULL), true))
SELECT session, CAST(generate_subscripts(aids, 1) AS INTEGER) AS pos, unnest(aids) AS aid, unnest(tss) AS ts FROM good
