-- The click kind of the stored matrix with trimmed digit keys as ids, the largest weight per pair.
SELECT CAST(trim(aid) AS BIGINT) AS aid, CAST(trim(neighbor) AS BIGINT) AS neighbor, max(weight) AS weight
FROM stored_covis
WHERE kind = 'clicks' AND weight IS NOT NULL
  AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')
GROUP BY 1, 2
