SELECT story_type, count(*) AS stories,
       CASE WHEN count(DISTINCT score) > 1 THEN regr_slope(comment_count, score) END AS slope,
       CASE WHEN count(DISTINCT score) > 1 THEN regr_intercept(comment_count, score) END AS intercept,
       CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT comment_count) > 1
            THEN corr(comment_count, score) END AS correlation
FROM $stg_hn_stories
WHERE score >= 0 AND comment_count IS NOT NULL
GROUP BY story_type
