SELECT 'event_type' AS facet, event_type AS value, row_number() OVER (ORDER BY event_type)::INT AS position
FROM $event_type_counts
UNION ALL
SELECT 'story_type', story_type, row_number() OVER (ORDER BY story_type)::INT
FROM $stg_hn_stories
WHERE story_type IS NOT NULL
GROUP BY story_type
UNION ALL
SELECT 'actor', actor_login, row_number() OVER (ORDER BY events DESC, actor_login)::INT FROM $top_actor_profiles
