-- Account handles that differ only in letter case, with their winning ids in handle order.
WITH accounts AS (
    SELECT '@' || p[2] AS handle, max_by(p[1], line_id) AS account_id
    FROM (SELECT line_id, string_split(line, ' ') AS p FROM account_ids) GROUP BY '@' || p[2]
)
SELECT lower(handle) AS folded, list(handle ORDER BY handle) AS handles, list(account_id ORDER BY handle) AS account_ids
FROM accounts GROUP BY lower(handle) HAVING count(*) >= 2
