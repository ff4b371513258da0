-- Per counted author: posts, graph degree and weight, topic rows and account id.
WITH a AS (
SELECT line_id, raw,
       CASE WHEN NOT ok THEN NULL
            WHEN sn IS NULL OR json_type(sn) = 'NULL' THEN NULL
            WHEN json_type(sn) = 'VARCHAR' AND json_extract_string(sn, '$') = '' THEN '@EMPTYNAME'
            WHEN json_type(sn) = 'VARCHAR' THEN '@' || json_extract_string(sn, '$')
            ELSE '@' || CAST(sn AS VARCHAR) END AS author,
       CASE WHEN NOT ok THEN 'unparsable'
            WHEN sn IS NULL OR json_type(sn) = 'NULL' THEN 'no_author'
            WHEN tx IS NULL OR json_type(tx) = 'NULL' THEN 'no_text' END AS reason
FROM (
    SELECT line_id, raw, ok,
           CASE WHEN ok THEN json_extract(raw, '$.user.screen_name') END AS sn,
           CASE WHEN ok THEN json_extract(raw, '$.text') END AS tx
    FROM (SELECT line_id, raw, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok FROM post_lines)
)
), active AS (
    SELECT author, count(*)::BIGINT AS n_posts FROM a WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3
), w AS (SELECT count(*) AS n FROM word_list),
t AS (SELECT line_id, string_split(line, chr(9)) AS p FROM topic_rows),
features AS (
    SELECT t.line_id, al.name AS author, coalesce(ac.n_posts, 1)::BIGINT AS n_posts,
           list_transform(t.p[2:], lambda x: x::INTEGER) AS topics
    FROM t JOIN author_list al ON al.pos = t.p[1]::BIGINT - (SELECT n FROM w)
    LEFT JOIN active ac ON ac.author = al.name
), accounts AS (
    SELECT '@' || p[2] AS handle, max_by(p[1], line_id) AS account_id
    FROM (SELECT line_id, string_split(line, ' ') AS p FROM account_ids) GROUP BY '@' || p[2]
), lines AS (
    SELECT line_id, raw, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok FROM post_lines
), fields AS (
    SELECT line_id, ok,
           CASE WHEN ok THEN json_extract(raw, '$.user.screen_name') END AS sn,
           CASE WHEN ok THEN json_extract(raw, '$.text') END AS tx
    FROM lines
), posts AS (
    SELECT line_id,
           CASE WHEN json_type(sn) = 'VARCHAR' AND json_extract_string(sn, '$') = '' THEN '@EMPTYNAME'
                WHEN json_type(sn) = 'VARCHAR' THEN '@' || json_extract_string(sn, '$')
                ELSE '@' || CAST(sn AS VARCHAR) END AS author,
           CASE WHEN json_type(tx) = 'VARCHAR' THEN json_extract_string(tx, '$') ELSE CAST(tx AS VARCHAR) END AS text
    FROM fields
    WHERE ok AND sn IS NOT NULL AND json_type(sn) <> 'NULL' AND tx IS NOT NULL AND json_type(tx) <> 'NULL'
), tokens AS (
    SELECT line_id, author, unnest(regexp_extract_all(text, 'https?://[^\s]+|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[@#][\p{L}\p{N}_]+|[\p{L}\p{N}_]+(?:[''’-][\p{L}\p{N}_]+)*|[:;=]-?[()DPp]|[.!?]+|[^\s]')) AS token FROM posts
), terms AS (
    SELECT t.line_id, t.author, lower(t.token) AS term
    FROM tokens t LEFT JOIN lexicon l ON l.word = lower(t.token)
    WHERE regexp_full_match(lower(t.token), '[a-z]{3,}') AND coalesce(l.tag, 'N') IN ('N', 'V', '^')
      AND lower(t.token) NOT IN (SELECT word FROM stop_words)
)
, edges AS (SELECT author, term AS word, count(*)::BIGINT AS weight FROM terms GROUP BY author, term),
counts AS (SELECT author, count(*)::BIGINT AS n_posts FROM a WHERE author IS NOT NULL GROUP BY author),
degrees AS (SELECT author, count(*)::BIGINT AS n_words, sum(weight)::BIGINT AS total_weight FROM edges GROUP BY author),
rows_per_author AS (SELECT author, count(*)::BIGINT AS n FROM features GROUP BY author)
SELECT c.author, c.n_posts, coalesce(d.n_words, 0)::BIGINT AS n_words, coalesce(d.total_weight, 0)::BIGINT AS total_weight,
       coalesce(r.n, 0)::BIGINT AS n_topic_rows, ac.account_id
FROM counts c LEFT JOIN degrees d ON d.author = c.author LEFT JOIN rows_per_author r ON r.author = c.author
LEFT JOIN accounts ac ON ac.handle = c.author
