-- Saved edges joined on both names to every listed id; repeated names repeat the edge.
WITH w AS (SELECT count(*) AS n FROM word_list),
f AS (SELECT line_id, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM saved_edges),
e AS (SELECT line_id, p[1] AS author, p[2] AS word, p[3]::BIGINT AS weight FROM f WHERE len(p) = 3)
SELECT e.line_id, (a.pos + (SELECT n FROM w))::BIGINT AS src, wl.pos::BIGINT AS dst, e.weight
FROM e JOIN author_list a ON a.name = e.author JOIN word_list wl ON wl.name = e.word
