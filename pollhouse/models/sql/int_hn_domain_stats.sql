SELECT domain, count(*) AS story_count, round(avg(score))::BIGINT AS avg_score,
       sum(comment_count)::BIGINT AS total_comments, max(score) AS max_score, min(score) AS min_score
FROM $stg_hn_stories
GROUP BY ALL
