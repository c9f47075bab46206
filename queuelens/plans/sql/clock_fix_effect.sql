SELECT source_system, count(*) AS tickets, count(resolved_at) AS resolved,
       count(*) FILTER (raw_hours < 0) AS negative_before, count(*) FILTER (resolution_hours < 0) AS negative_after,
       avg(raw_hours) AS mean_hours_before, avg(resolution_hours) AS mean_hours_after
FROM timed
JOIN (SELECT ticket_id, date_diff('microsecond', created_at, resolved_at) / 3.6e9 AS raw_hours FROM kept)
    USING (ticket_id)
GROUP BY source_system
