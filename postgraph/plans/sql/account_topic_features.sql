-- Topic feature rows re-keyed by the winning account id of the equal handle.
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
)
SELECT f.line_id, a.account_id, f.n_posts, f.topics FROM features f JOIN accounts a ON a.handle = f.author
