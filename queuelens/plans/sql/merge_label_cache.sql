WITH answers AS (
    SELECT prompt_version, ticket_id, coalesce(arg_max(label, call_id) FILTER (status <> 'failed'), 'INVALID') AS answer
    FROM decoded
    GROUP BY ALL
),
merged AS (
    SELECT *, CASE WHEN label IS NULL THEN 'inserted'
                   WHEN label NOT IN (SELECT label FROM categories) AND answer IN (SELECT label FROM categories)
                       THEN 'repaired'
                   ELSE 'kept' END AS action
    FROM label_cache FULL JOIN answers USING (prompt_version, ticket_id)
)
SELECT prompt_version, ticket_id, if(action = 'kept', label, answer) AS label, action FROM merged
