-- Saved edges with weight other than zero encoded with the saved lists in their own order.
WITH w AS (SELECT count(*) AS n FROM word_list),
f AS (SELECT line_id, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM saved_edges),
e AS (SELECT line_id, p[1] AS author, p[2] AS word, p[3]::BIGINT AS weight FROM f WHERE len(p) = 3),
a AS (SELECT name, max(pos) AS pos FROM author_list GROUP BY name),
d AS (SELECT name, max(pos) AS pos FROM word_list GROUP BY name)
SELECT e.line_id, (a.pos + (SELECT n FROM w))::BIGINT AS src, d.pos::BIGINT AS dst, e.weight
FROM e JOIN a ON a.name = e.author JOIN d ON d.name = e.word
WHERE e.weight <> 0
