SELECT hn_id, score, comment_count, comment_count::DOUBLE / nullif(score, 0) AS comments_per_point FROM hn_stories_raw
