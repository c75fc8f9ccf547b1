-- One text-keyed row per distinct non-empty test session with its item and time arrays as JSON.
SELECT CAST(session AS VARCHAR) AS session,
       '[' || array_to_string(list_transform(events, lambda e: CAST(e.aid AS VARCHAR)), ',') || ']' AS aids_json,
       '[' || array_to_string(list_transform(events, lambda e: CAST(e.ts AS VARCHAR)), ',') || ']' AS ts_json
FROM (SELECT DISTINCT session, events FROM test_sessions) WHERE len(events) > 0
