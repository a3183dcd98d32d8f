SELECT DISTINCT domain, domain_story_count, domain_avg_score, domain_max_score
FROM $mart_hn_top_stories
WHERE score >= 100
ORDER BY domain_avg_score DESC, domain
LIMIT 15
