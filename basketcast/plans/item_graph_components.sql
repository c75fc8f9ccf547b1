-- Connected components of the stored click matrix taken as undirected, labelled by their smallest item.
WITH RECURSIVE e AS (
    SELECT DISTINCT CAST(trim(aid) AS BIGINT) AS src, CAST(trim(neighbor) AS BIGINT) AS dst
    FROM stored_covis
    WHERE kind = 'clicks' AND weight IS NOT NULL
      AND regexp_full_match(trim(aid), '[0-9]+') AND regexp_full_match(trim(neighbor), '[0-9]+')),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(node, comp) AS (SELECT DISTINCT src, src FROM u UNION SELECT u.dst, r.comp FROM r JOIN u ON u.src = r.node)
SELECT node AS aid, min(comp) AS component FROM r GROUP BY 1
