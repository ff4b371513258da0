-- Saved edge lines split on tabs after trailing tabs are removed; three fields make an edge.
WITH f AS (
    SELECT line_id, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM saved_edges
)
SELECT line_id,
       CASE WHEN len(p) = 3 THEN p[1] END AS author,
       CASE WHEN len(p) = 3 THEN p[2] END AS word,
       CASE WHEN len(p) = 3 THEN p[3]::BIGINT END AS weight,
       CASE WHEN len(p) = 3 THEN NULL ELSE 'fields' END AS reason
FROM f
