SELECT event_id, event_type, actor_login, repo_name, created_at
FROM github_events_raw
WHERE regexp_matches(repo_name, 'café|cache.*kit|^mirza', 'i')
   OR regexp_matches(actor_login, 'café|cache.*kit|^mirza', 'i')
