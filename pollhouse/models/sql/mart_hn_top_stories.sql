SELECT * EXCLUDE (posted_day), count(*) OVER same_domain AS domain_story_count,
       round(avg(score) OVER same_domain)::BIGINT AS domain_avg_score, max(score) OVER same_domain AS domain_max_score
FROM $stg_hn_stories
WINDOW same_domain AS (PARTITION BY domain)
