SELECT prompt_version, month, count(*) AS tickets, count(categories.label) AS cached_valid,
       count(label_cache.label) - cached_valid AS cached_invalid, count(*) - count(label_cache.label) AS uncached
FROM kept
JOIN prompts ON true
LEFT JOIN label_cache USING (ticket_id, prompt_version)
LEFT JOIN categories ON categories.label = label_cache.label
GROUP BY prompt_version, month
