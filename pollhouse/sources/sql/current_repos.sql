SELECT * FROM github_repos_raw
QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY updated_at DESC NULLS LAST, repo_id DESC) = 1
