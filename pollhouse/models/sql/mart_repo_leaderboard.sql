SELECT * FROM $int_repo_activity ORDER BY total_events DESC, repo_name LIMIT 50
