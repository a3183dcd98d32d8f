SELECT author, count(*) AS stories, avg(score) AS avg_score, sum(comment_count)::BIGINT AS total_comments
FROM hn_stories_raw
WHERE author IS NOT NULL
GROUP BY ALL
ORDER BY stories DESC, author
LIMIT 20
