WITH kept AS $filter_stories
SELECT 'kpi' AS figure, unnest(['stories', 'avg_score', 'avg_comments', 'unique_authors', 'max_score']) AS label,
       unnest([count(*), avg(score), avg(comment_count), count(DISTINCT author), max(score)]) AS value
FROM kept
UNION ALL
SELECT unnest(['day_stories', 'day_avg_score']), posted_day::VARCHAR, unnest([count(*), avg(score)])
FROM kept
WHERE posted_day IS NOT NULL
GROUP BY posted_day
UNION ALL SELECT 'type', story_type, count(*) FROM kept GROUP BY story_type
UNION ALL SELECT 'type_share', story_type, count(*) / sum(count(*)) OVER () FROM kept GROUP BY story_type
UNION ALL (SELECT 'domain', domain, count(*) FROM kept GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 10)
