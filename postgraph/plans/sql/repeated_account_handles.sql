-- Handles on two or more account lines, their distinct ids and the winning id.
WITH f AS (SELECT line_id, p[1] AS account_id, '@' || p[2] AS handle
           FROM (SELECT line_id, string_split(line, ' ') AS p FROM account_ids))
SELECT handle, count(*)::BIGINT AS n_lines, count(DISTINCT account_id)::BIGINT AS n_ids,
       max_by(account_id, line_id) AS winner, list_sort(list_distinct(list(account_id))) AS ids
FROM f GROUP BY handle HAVING count(*) >= 2
