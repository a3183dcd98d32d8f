SELECT 'kpi' AS figure, unnest(['github_events', 'hn_stories', 'hn_avg_score', 'runs']) AS label,
       unnest([github_events, hn_stories, hn_avg_score, runs]) AS value
FROM $overview_kpis
UNION ALL SELECT metric, run::VARCHAR, records FROM $run_volumes
UNION ALL SELECT 'type_share', event_type, share FROM $top_type_shares
