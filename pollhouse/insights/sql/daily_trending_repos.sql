WITH counts AS (
    SELECT created_at::DATE AS event_day, repo_name, count(*) AS events,
           count(DISTINCT actor_login) AS unique_contributors
    FROM github_events_raw
    WHERE created_at IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY ALL
)
SELECT today.event_day,
       row_number() OVER (PARTITION BY today.event_day ORDER BY today.events DESC, today.repo_name)::INT AS position,
       today.repo_name, today.events, today.unique_contributors, coalesce(yesterday.events, 0) AS previous_day_events
FROM counts AS today
LEFT JOIN counts AS yesterday ON yesterday.repo_name = today.repo_name AND yesterday.event_day = today.event_day - 1
QUALIFY position <= 20
