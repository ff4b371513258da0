-- Saved edges whose word is three or more ASCII lower-case letters, is not a stop word
-- and has a positive weight.
WITH f AS (
    SELECT line_id, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM saved_edges
), e AS (
    SELECT line_id, p[1] AS author, p[2] AS word, p[3]::BIGINT AS weight FROM f WHERE len(p) = 3
)
SELECT line_id, author, word, weight
FROM e
WHERE regexp_full_match(word, '[a-z]{3,}') AND weight > 0
  AND word NOT IN (SELECT word FROM stop_words)
