-- Topic rows whose id is not an author id, whose length is unusual, or whose id repeats.
WITH w AS (SELECT count(*) AS n FROM word_list), u AS (SELECT count(*) AS n FROM author_list),
t AS (SELECT line_id, p[1]::BIGINT AS id, (len(p) - 1)::INTEGER AS n_topics
      FROM (SELECT line_id, string_split(line, chr(9)) AS p FROM topic_rows)),
usual AS (SELECT n_topics FROM t GROUP BY n_topics ORDER BY count(*) DESC, n_topics DESC LIMIT 1),
rep AS (SELECT id FROM t GROUP BY id HAVING count(*) > 1)
SELECT line_id, id, 'not_author_id' AS problem, n_topics FROM t
    WHERE id < (SELECT n FROM w) OR id >= (SELECT n FROM w) + (SELECT n FROM u)
UNION ALL SELECT line_id, id, 'length', n_topics FROM t WHERE n_topics <> (SELECT n_topics FROM usual)
UNION ALL SELECT line_id, id, 'repeated_id', n_topics FROM t WHERE id IN (SELECT id FROM rep)
