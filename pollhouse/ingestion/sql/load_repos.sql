WITH seen AS (
    SELECT repo_id, repo_name, split_part(repo_name, '/', 1) AS owner
    FROM github_events_raw WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, repo_name) = 1
)
SELECT * FROM github_repos_raw
UNION ALL BY NAME
SELECT *, 0 AS stars, 0 AS forks, 0 AS open_issues, TIMESTAMP '2025-04-08 00:00:00' AS ingested_at
FROM seen ANTI JOIN github_repos_raw USING (repo_id) WHERE length(repo_name) <= 512 AND length(owner) <= 255
