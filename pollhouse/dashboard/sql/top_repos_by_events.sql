SELECT repo_name, total_events FROM $int_repo_activity ORDER BY total_events DESC, repo_name LIMIT 20
