WITH uncut AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ingest_seq) = 1)
SELECT assigned_team, count(*) FILTER (NOT is_cut) AS tickets_uncut, count(*) FILTER (is_cut) AS tickets_cut,
       100 * tickets_uncut / nullif((SELECT count(*) FROM uncut), 0) AS pct_uncut,
       100 * tickets_cut / nullif((SELECT count(*) FROM kept), 0) AS pct_cut
FROM (SELECT assigned_team, false AS is_cut FROM uncut UNION ALL SELECT assigned_team, true FROM kept)
GROUP BY assigned_team
