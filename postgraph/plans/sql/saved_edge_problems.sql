-- Saved edge lines that re-filtering or encoding would reject, drop or fail on, one row per problem.
WITH f AS (
    SELECT line_id, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM saved_edges
), e AS (
    SELECT line_id, line, len(p) = 3 AS three,
           CASE WHEN len(p) = 3 THEN p[1] END AS author, CASE WHEN len(p) = 3 THEN p[2] END AS word,
           CASE WHEN len(p) = 3 THEN p[3]::BIGINT END AS weight
    FROM f
)
SELECT line_id, 'fields' AS problem, line FROM e WHERE NOT three
UNION ALL SELECT line_id, 'zero_weight', line FROM e WHERE three AND weight = 0
UNION ALL SELECT line_id, 'negative_weight', line FROM e WHERE three AND weight < 0
UNION ALL SELECT line_id, 'unlisted_author', line FROM e
    WHERE three AND weight <> 0 AND author NOT IN (SELECT name FROM author_list)
UNION ALL SELECT line_id, 'unlisted_word', line FROM e
    WHERE three AND weight <> 0 AND word NOT IN (SELECT name FROM word_list)
