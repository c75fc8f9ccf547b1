-- Every merged or expected submission key with its item count and the first rule it breaks.
WITH merged AS (SELECT session_type, arg_min(coalesce(labels, ''), (part, coalesce(labels, ''))) AS labels
                FROM submission_parts GROUP BY 1),
expected AS (SELECT CAST(session AS VARCHAR) || '_' || type AS session_type
             FROM (SELECT DISTINCT session FROM test_sessions), (SELECT unnest(['clicks', 'carts', 'orders']) AS type)),
j AS (SELECT coalesce(m.session_type, e.session_type) AS session_type, m.labels,
             m.session_type IS NOT NULL AS present, e.session_type IS NOT NULL AS known,
             list_filter(string_split(coalesce(m.labels, ''), ' '), lambda t: t <> '') AS tokens
      FROM merged m FULL OUTER JOIN expected e ON m.session_type = e.session_type)
SELECT session_type, CAST(CASE WHEN present THEN len(tokens) ELSE 0 END AS INTEGER) AS n_items,
       CASE WHEN NOT present THEN 'missing'
            WHEN NOT known THEN 'bad_key'
            WHEN len(list_filter(tokens, lambda t: NOT regexp_full_match(t, '[0-9]+'))) > 0 THEN 'bad_item'
            WHEN len(list_distinct(tokens)) < len(tokens) THEN 'duplicate_item'
            WHEN len(tokens) > 20 THEN 'too_many'
            ELSE 'ok' END AS reason
FROM j
