-- Each topic row's id as an author (word-list length plus list position), a word, or unknown.
WITH w AS (SELECT count(*) AS n FROM word_list), u AS (SELECT count(*) AS n FROM author_list),
t AS (SELECT line_id, string_split(line, chr(9))[1]::BIGINT AS id FROM topic_rows)
SELECT t.line_id, t.id,
       CASE WHEN t.id >= (SELECT n FROM w) AND t.id < (SELECT n FROM w) + (SELECT n FROM u) THEN 'author'
            WHEN t.id >= 0 AND t.id < (SELECT n FROM w) THEN 'word' ELSE 'unknown' END AS kind,
       coalesce(a.name, wl.name) AS name
FROM t
LEFT JOIN author_list a ON a.pos = t.id - (SELECT n FROM w)
LEFT JOIN word_list wl ON wl.pos = t.id AND t.id < (SELECT n FROM w)
