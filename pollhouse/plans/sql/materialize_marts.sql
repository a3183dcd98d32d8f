SELECT model, layer, kind, row_count
FROM (VALUES
    ('stg_github_events', 'staging', 'view', (SELECT count(*) FROM $stg_github_events)),
    ('stg_hn_stories', 'staging', 'view', (SELECT count(*) FROM $stg_hn_stories)),
    ('stg_ingestion_log', 'staging', 'view', (SELECT count(*) FROM $stg_ingestion_log)),
    ('int_github_event_counts', 'intermediate', 'view', (SELECT count(*) FROM $int_github_event_counts)),
    ('int_repo_activity', 'intermediate', 'view', (SELECT count(*) FROM $int_repo_activity)),
    ('int_actor_activity', 'intermediate', 'view', (SELECT count(*) FROM $int_actor_activity)),
    ('int_hn_domain_stats', 'intermediate', 'view', (SELECT count(*) FROM $int_hn_domain_stats)),
    ('mart_github_summary', 'marts', 'table', (SELECT count(*) FROM $mart_github_summary)),
    ('mart_hn_top_stories', 'marts', 'table', (SELECT count(*) FROM $mart_hn_top_stories)),
    ('mart_combined_activity', 'marts', 'table', (SELECT count(*) FROM $mart_combined_activity)),
    ('mart_repo_leaderboard', 'marts', 'table', (SELECT count(*) FROM $mart_repo_leaderboard)),
    ('mart_run_health', 'marts', 'table', (SELECT count(*) FROM $mart_run_health)),
    ('mart_hn_summary', 'marts', 'table', (SELECT count(*) FROM $mart_hn_summary)),
    ('mart_combined_trending', 'marts', 'table', (SELECT count(*) FROM $mart_combined_trending))
) AS models (model, layer, kind, row_count)
