-- Saved author and word lists in one id space: words keep their largest position,
-- authors take the word-list length plus their largest position.
WITH w AS (SELECT count(*) AS n FROM word_list)
SELECT 'word' AS kind, name, max(pos)::BIGINT AS id, count(*)::BIGINT AS n_lines
FROM word_list GROUP BY name
UNION ALL
SELECT 'author' AS kind, name, (max(pos) + (SELECT n FROM w))::BIGINT AS id, count(*)::BIGINT AS n_lines
FROM author_list GROUP BY name
