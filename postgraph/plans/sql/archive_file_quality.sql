-- Per archive file: lines, readable posts, rejects by reason and distinct authors.
WITH lines AS (
    SELECT line_id, archive, raw, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok
    FROM post_lines
), fields AS (
    SELECT line_id, archive, raw, ok,
           CASE WHEN ok THEN json_extract(raw, '$.user.screen_name') END AS sn,
           CASE WHEN ok THEN json_extract(raw, '$.text') END AS tx,
           CASE WHEN ok THEN json_extract(raw, '$.repost_count') END AS rc,
           CASE WHEN ok THEN json_extract(raw, '$.user.followers_count') END AS fc,
           CASE WHEN ok THEN json_extract(raw, '$.id') END AS pid,
           CASE WHEN ok THEN json_extract(raw, '$.lang') END AS lg
    FROM lines
), posts AS (
    SELECT line_id, archive, raw,
           CASE WHEN NOT ok THEN NULL
                WHEN sn IS NULL OR json_type(sn) = 'NULL' THEN NULL
                WHEN json_type(sn) = 'VARCHAR' AND json_extract_string(sn, '$') = '' THEN '@EMPTYNAME'
                WHEN json_type(sn) = 'VARCHAR' THEN '@' || json_extract_string(sn, '$')
                ELSE '@' || CAST(sn AS VARCHAR) END AS author,
           CASE WHEN NOT ok THEN 'unparsable'
                WHEN sn IS NULL OR json_type(sn) = 'NULL' THEN 'no_author'
                WHEN tx IS NULL OR json_type(tx) = 'NULL' THEN 'no_text' END AS reason,
           CASE WHEN json_type(rc) IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(CAST(rc AS VARCHAR) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(CAST(rc AS VARCHAR) AS INTEGER) END AS repost_count,
           CASE WHEN json_type(fc) IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(CAST(fc AS VARCHAR) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(CAST(fc AS VARCHAR) AS INTEGER) END AS followers,
           CASE WHEN json_type(pid) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(pid AS VARCHAR) AS BIGINT) END AS post_id,
           CASE WHEN json_type(lg) = 'VARCHAR' THEN json_extract_string(lg, '$') END AS lang
    FROM fields
)
SELECT archive, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_posts,
       count(*) FILTER (WHERE reason = 'unparsable')::BIGINT AS n_unparsable,
       count(*) FILTER (WHERE reason = 'no_author')::BIGINT AS n_no_author,
       count(*) FILTER (WHERE reason = 'no_text')::BIGINT AS n_no_text,
       count(DISTINCT author)::BIGINT AS n_authors
FROM posts GROUP BY archive
