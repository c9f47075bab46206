WITH spans AS (
    SELECT * REPLACE (coalesce(to_date, 'infinity') AS to_date)
    FROM agents
    WHERE from_date <= coalesce(to_date, 'infinity')
),
shared AS (
    SELECT one.roster_seq AS first_seq, other.roster_seq AS second_seq, agent_id, one.team AS first_team,
           other.team AS second_team, greatest(one.from_date, other.from_date) AS overlap_from,
           least(one.to_date, other.to_date) AS overlap_to
    FROM spans AS one JOIN spans AS other USING (agent_id)
    WHERE one.roster_seq < other.roster_seq AND one.from_date <= other.to_date AND other.from_date <= one.to_date
)
SELECT * REPLACE (nullif(overlap_to, 'infinity') AS overlap_to),
       (
           SELECT count(*) FROM kept
           WHERE kept.agent_id = shared.agent_id AND created_at BETWEEN overlap_from AND shared.overlap_to
       ) AS tickets
FROM shared
