SELECT posted_day, count(*) AS stories, avg(score) AS avg_score
FROM $stg_hn_stories
WHERE score >= 0 AND posted_day IS NOT NULL
GROUP BY ALL
