SELECT *, 100 * tickets / sum(tickets) OVER (PARTITION BY old_version, new_version, old_label) AS pct_of_old
FROM (
    SELECT earlier.prompt_version AS old_version, later.prompt_version AS new_version, earlier.label AS old_label,
           later.label AS new_label, count(*) AS tickets
    FROM label_cache AS earlier JOIN label_cache AS later USING (ticket_id)
    WHERE earlier.prompt_version < later.prompt_version
    GROUP BY ALL
)
