-- One summed weight per author and word over saved edge lines with three fields and a
-- weight other than zero.
WITH f AS (
    SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM saved_edges
), e AS (
    SELECT p[1] AS author, p[2] AS word, p[3]::BIGINT AS weight FROM f WHERE len(p) = 3
)
SELECT author, word, sum(weight)::BIGINT AS weight, count(*)::BIGINT AS n_lines
FROM e WHERE weight <> 0
GROUP BY author, word
