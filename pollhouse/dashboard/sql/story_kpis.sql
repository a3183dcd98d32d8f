SELECT count(*) AS stories, avg(score) AS avg_score, avg(comment_count) AS avg_comments,
       count(DISTINCT author) AS unique_authors, max(score) AS max_score
FROM $stg_hn_stories
WHERE score >= 0
