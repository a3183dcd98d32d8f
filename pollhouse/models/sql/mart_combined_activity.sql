WITH activity AS (
    SELECT created_at AS moment, event_id, [event_type, actor_login] AS typed_actor
    FROM github_events_raw
    WHERE actor_login IS NOT NULL
    UNION ALL BY NAME SELECT time_posted AS moment, hn_id, score, comment_count FROM $stg_hn_stories
)
SELECT moment::DATE::TIMESTAMP AS activity_date, count(event_id) AS github_events,
       count(DISTINCT typed_actor) AS github_unique_actors, count(hn_id) AS hn_stories,
       coalesce(round(avg(score)), 0)::BIGINT AS hn_avg_score,
       coalesce(sum(comment_count), 0)::BIGINT AS hn_total_comments
FROM activity
WHERE moment IS NOT NULL
GROUP BY ALL
