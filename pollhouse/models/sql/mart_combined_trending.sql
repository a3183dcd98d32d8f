WITH entries (source, name, url, score_or_activity, engagement, published_at) AS (
    (SELECT 'github', repo_name, NULL::VARCHAR, total_events, unique_contributors, last_event_at
     FROM $mart_repo_leaderboard ORDER BY total_events DESC, repo_name LIMIT 20)
    UNION ALL
    SELECT 'hacker_news', title, url, score, comment_count, time_posted FROM $mart_hn_summary WHERE score_rank <= 20
)
SELECT *, rank() OVER (PARTITION BY source ORDER BY score_or_activity DESC NULLS FIRST) AS source_rank FROM entries
