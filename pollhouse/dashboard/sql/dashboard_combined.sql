SELECT 'kpi' AS figure,
       unnest(['github_events', 'github_actors', 'github_repos', 'hn_stories', 'hn_avg_score', 'hn_avg_comments'])
           AS label,
       unnest([github_events, github_actors, github_repos, hn_stories, hn_avg_score, hn_avg_comments]) AS value
FROM $platform_kpis
UNION ALL SELECT 'type', event_type, events FROM $event_type_counts
UNION ALL SELECT 'type_share', event_type, share FROM $top_type_shares
UNION ALL SELECT 'domain_share', domain, stories / sum(stories) OVER () FROM $top_domains
UNION ALL SELECT 'runs', pipeline || '|' || status, runs FROM $run_status_counts
