SELECT day, assigned_team, count(*) FILTER (created_at::DATE = day) AS opened,
       count(*) FILTER (created_at::DATE <= day AND (resolved_at IS NULL OR resolved_at::DATE > day)) AS open_at_end
FROM timed, (SELECT DISTINCT created_at::DATE AS day FROM kept)
WHERE assigned_team IS NOT NULL
GROUP BY ALL
