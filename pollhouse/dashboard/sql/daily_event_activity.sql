SELECT event_day::TIMESTAMP AS activity_date, count(*) AS github_events,
       count(DISTINCT actor_login) AS github_unique_actors
FROM $with_date_and_hour
WHERE created_at IS NOT NULL
GROUP BY ALL
