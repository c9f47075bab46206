-- The views that every statement in this folder may use. Unused ones cost nothing.
WITH kept AS (
    SELECT *, strftime(created_at, '%Y-%m') AS month
    FROM tickets
    WHERE created_at >= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ingest_seq) = 1
),
timed AS (
    SELECT *,
           date_diff('microsecond', first_response_at, resolved_at) / 1e6 / 3600 AS handle_hours,
           date_diff('microsecond', created_at, resolved_at) / 1e6 / 3600 AS resolution_hours,
           date_diff('microsecond', created_at, first_response_at) / 1e6 / 60 AS first_response_min
    FROM (
        SELECT * REPLACE (
            if(source_system = 'legacy_fd', resolved_at + INTERVAL 330 MINUTE, resolved_at) AS resolved_at
        )
        FROM kept
    )
),
resolver AS (
    SELECT ticket_id, site AS agent_site, team AS agent_team, shift AS agent_shift, tier AS agent_tier
    FROM kept JOIN agents USING (agent_id)
    WHERE from_date <= created_at AND (to_date IS NULL OR created_at <= to_date)
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY roster_seq) = 1
),
clean AS (
    SELECT timed.*, sla_minutes AS sla_target_min,
           coalesce(first_response_min > sla_minutes, false) AS sla_breach,
           hour(created_at)::INTEGER AS hour_of_day, transfers IS NOT NULL AS has_transfer_data,
           transfers > 0 AS transferred, agent_site, agent_team, agent_shift, agent_tier
    FROM timed LEFT JOIN channels USING (channel) LEFT JOIN resolver USING (ticket_id)
),
cached AS (SELECT ticket_id, label FROM label_cache WHERE prompt_version = 'v3'),
valid_labels AS (SELECT * FROM cached SEMI JOIN categories USING (label)),
owned AS (
    SELECT clean.*, coalesce(bought.label, category) AS true_category,
           coalesce(owner_team, frontline_team) AS true_owner, frontline_team
    FROM clean
    LEFT JOIN valid_labels AS bought USING (ticket_id)
    LEFT JOIN categories ON categories.label = coalesce(bought.label, category)
    LEFT JOIN channels USING (channel)
),
headcount AS (
    SELECT team, month, count(DISTINCT agent_id) AS agents
    FROM agents, (SELECT DISTINCT month, date_trunc('month', created_at) AS first_day FROM kept)
    WHERE team IS NOT NULL AND from_date < first_day + INTERVAL 1 MONTH
      AND (to_date IS NULL OR to_date >= first_day)
    GROUP BY ALL
),
lenses AS (
    SELECT month, 'assigned' AS lens, assigned_team AS team FROM owned
    UNION ALL SELECT month, 'resolved', agent_team FROM owned
    UNION ALL SELECT month, 'true_owner', true_owner FROM owned
),
recent_months AS (SELECT DISTINCT month FROM kept ORDER BY month DESC LIMIT 6),
recent_agents AS (
    SELECT team, sum(agents) / (SELECT count(*) FROM recent_months) AS agents
    FROM headcount SEMI JOIN recent_months USING (month)
    GROUP BY team
),
recent AS (
    SELECT *, (SELECT count(*) FROM recent_months) AS months
    FROM (
        SELECT team, count(*) FILTER (lens = 'resolved') AS resolved,
               count(*) FILTER (lens = 'true_owner') AS true_owner
        FROM lenses SEMI JOIN recent_months USING (month)
        WHERE lens <> 'assigned' AND team <> 'Escalations & Warranty'
        GROUP BY team
    )
    LEFT JOIN recent_agents USING (team)
),
queue_transfers AS (
    SELECT queue_tickets, queue_rate, other_rate, queue_sum - other_rate * queue_tickets AS excess_transfers,
           months, excess_transfers / nullif(months, 0) * 3 AS excess_per_quarter,
           excess_per_quarter * 305 AS cost_per_quarter
    FROM (
        SELECT count(*) FILTER (assigned_team = 'Billing') AS queue_tickets,
               avg(transfers) FILTER (assigned_team = 'Billing') AS queue_rate,
               coalesce(sum(transfers) FILTER (assigned_team = 'Billing'), 0) AS queue_sum,
               avg(transfers) FILTER (assigned_team IS DISTINCT FROM 'Billing') AS other_rate,
               count(DISTINCT month) AS months
        FROM kept
        WHERE transfers IS NOT NULL
    )
),
distinct_orders AS (SELECT DISTINCT * FROM shop_orders),
prepared AS (
    SELECT ticket_id, ingest_seq, line[:600] AS text, length(line) > 600 AS was_cut
    FROM (
        SELECT *, regexp_replace(replace(replace(coalesce(customer_message, ''), '\n', ' '), chr(10), ' '),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line
        FROM kept
    )
),
-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are mapped beforehand.
segmented_notes AS (
    SELECT note,
           replace(lower(regexp_replace(replace(note, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '\n', chr(10))
               AS text,
           regexp_extract_all(
               text,
               'issue:[\t-\r\x85\pZ]*([^|\n>]*?)(?:[\t-\r\x85\pZ]*(?:\||->|\.[\t-\r\x85\pZ]|\n|//)|$)', 1
           )[:1] AS issue,
           [regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR part IN regexp_split_to_array(text, '\||->|\.[\t-\r\x85\pZ]|\n|//| - ')] AS parts,
           list_concat(issue, [part FOR part IN parts IF part <> ''])[:3] AS segments
    FROM (SELECT agent_notes AS note FROM tickets UNION SELECT agent_notes FROM reviewed_labels)
    WHERE note IS NOT NULL
),
matched_notes AS (
    SELECT note AS agent_notes, label AS note_label, rule_order, segment_no::INTEGER AS segment_no
    FROM (SELECT note, unnest(segments) AS segment, generate_subscripts(segments, 1) AS segment_no FROM segmented_notes)
    JOIN (
        SELECT * FROM (SELECT DISTINCT unnest(segments) AS segment FROM segmented_notes), note_rules
        WHERE regexp_matches(segment, note_pattern)
    ) USING (segment)
    QUALIFY row_number() OVER (PARTITION BY note ORDER BY segment_no, rule_order) = 1
),
gold AS (SELECT * FROM reviewed_labels WHERE gold_label IN (SELECT label FROM categories)),
dev_answers AS (
    SELECT ticket_id, arg_min(label, rule_order) AS answer
    FROM (
        SELECT ticket_id,
               min(regexp_replace(replace(replace(coalesce(customer_message, ''), '\n', ' '), chr(10), ' '),
                                  '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')[:600]) AS text
        FROM gold
        WHERE gold_set = 'dev'
        GROUP BY ticket_id
    )
    JOIN note_rules ON regexp_matches(lower(text), note_pattern)
    GROUP BY ticket_id
    HAVING answer IN (SELECT label FROM categories)
),
predictions AS (
    SELECT gold.*, prompt_version, coalesce(label, 'INVALID') AS llm, label IS NULL AS uncached
    FROM gold
    JOIN (SELECT DISTINCT prompt_version FROM label_cache) ON true
    LEFT JOIN label_cache USING (ticket_id, prompt_version)
),
training AS (
    SELECT ticket_id, lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM prepared SEMI JOIN valid_labels USING (ticket_id) ANTI JOIN gold USING (ticket_id)
),
calls AS (
    SELECT *, if(json_valid(reply_text), reply_text, NULL)::JSON AS reply,
           json_extract(reply, '$.labels[*]') AS entries,
           coalesce(
               json_type(reply, '$.labels') = 'ARRAY'
               AND len([entry FOR entry IN entries IF json_exists(entry, '$.id') AND json_exists(entry, '$.category')])
                   = len(entries),
               false
           ) AS usable
    FROM (SELECT DISTINCT * FROM model_calls)
),
decoded AS (
    SELECT call_id, ticket_id, prompt_version, coalesce(categories.label, 'INVALID') AS label,
           CASE WHEN NOT usable THEN 'failed' WHEN place IS NULL THEN 'missing'
                WHEN categories.label IS NULL THEN 'off_taxonomy' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT call_id, prompt_version, usable, unnest(ticket_ids) AS ticket_id FROM calls)
    LEFT JOIN (
        SELECT call_id, entry ->> 'id' AS ticket_id, entry ->> 'category' AS category, place
        FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM calls WHERE usable)
        QUALIFY row_number() OVER (PARTITION BY call_id, entry ->> 'id' ORDER BY place DESC) = 1
    ) USING (call_id, ticket_id)
    LEFT JOIN categories ON categories.label = category
    WHERE ticket_id IS NOT NULL
),
ledger AS (
    SELECT prompt_version,
           (coalesce(try_cast(opening ->> 'prompt_tokens' AS BIGINT), 0) + coalesce(sent, 0))::BIGINT AS prompt_tokens,
           (coalesce(try_cast(opening ->> 'completion_tokens' AS BIGINT), 0) + coalesce(received, 0))::BIGINT
               AS completion_tokens,
           coalesce(try_cast(opening ->> 'calls' AS BIGINT), 0) + coalesce(billed, 0) AS calls,
           (coalesce(try_cast(opening ->> 'tickets' AS BIGINT), 0) + if(billed > 0, coalesce(asked, 0), 0))::BIGINT
               AS tickets
    FROM (SELECT prompt_version, if(json_valid(ledger_json), ledger_json, NULL)::JSON AS opening FROM prompts)
    FULL JOIN (
        SELECT prompt_version, sum(token_usage.prompt_tokens) AS sent, sum(token_usage.completion_tokens) AS received,
               count(token_usage) AS billed, sum(len(ticket_ids)) FILTER (attempt = 1) AS asked
        FROM calls
        GROUP BY prompt_version
    ) USING (prompt_version)
),
export_lines AS (
    SELECT export_id, file_name, record_no,
           [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1)] AS fields
    FROM (
        SELECT export_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (SELECT *, regexp_extract_all(csv_text, '(?:[^"\r\n]|"[^"]*")+') AS lines FROM ticket_exports)
    )
),
export_records AS (
    SELECT export_id, body.file_name, body.record_no,
           map(head.fields, list_resize(body.fields, len(head.fields))) AS cell,
           CASE WHEN len(body.fields) <> len(head.fields) THEN 'field_count'
                WHEN cell['ticket_id'] IS NULL THEN 'missing_id'
                WHEN list_bool_or([text IS DISTINCT FROM strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                                   FOR text IN [cell['created_at'], cell['first_response_at'], cell['resolved_at']]])
                    THEN 'bad_timestamp'
                WHEN NOT regexp_full_match(cell['transfers'], '\d{1,9}(\.0)?') THEN 'bad_transfers' END AS reason
    FROM export_lines AS body JOIN export_lines AS head USING (export_id)
    WHERE head.record_no = 0 AND body.record_no > 0
),
exported AS (
    SELECT export_id, record_no, cell['ticket_id'] AS ticket_id,
           try_cast(cell['created_at'] AS TIMESTAMP) AS created_at,
           try_cast(cell['first_response_at'] AS TIMESTAMP) AS first_response_at,
           try_cast(cell['resolved_at'] AS TIMESTAMP) AS resolved_at, cell['source_system'] AS source_system,
           cell['channel'] AS channel, cell['category'] AS category, cell['assigned_team'] AS assigned_team,
           cell['agent_id'] AS agent_id, try_cast(cell['transfers'] AS INTEGER) AS transfers,
           cell['customer_message'] AS customer_message, cell['agent_notes'] AS agent_notes
    FROM export_records
    WHERE reason IS NULL
),
newly_exported AS (
    SELECT *, strftime(created_at, '%Y-%m') AS month
    FROM exported ANTI JOIN (SELECT ticket_id FROM kept) USING (ticket_id)
    WHERE created_at >= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY export_id, record_no) = 1
)
