SELECT hn_id, title, url, score, author, comment_count, story_type,
       CASE WHEN score >= 500 THEN 'Viral' WHEN score >= 200 THEN 'Trending' WHEN score >= 100 THEN 'Popular'
            WHEN score >= 50 THEN 'Good' ELSE 'Normal' END AS score_tier,
       time_posted, posted_day,
       rank() OVER (ORDER BY score DESC NULLS FIRST) AS score_rank,
       rank() OVER (ORDER BY comment_count DESC NULLS FIRST) AS comment_rank
FROM $stg_hn_stories
