SELECT repo_name, repo_id, owner, language, stars, forks, open_issues, description, html_url, created_at, updated_at
FROM (SELECT DISTINCT repo_name FROM github_events_raw WHERE repo_name IS NOT NULL)
LEFT JOIN $current_repos USING (repo_name)
