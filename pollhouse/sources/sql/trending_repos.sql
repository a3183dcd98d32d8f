SELECT language_filter, repo_id, repo_name, owner, language, stars, forks, html_url
FROM (SELECT unnest(['', 'python']) AS language_filter, * FROM github_repos_raw)
WHERE stars > 100 AND language_filter IN ('', lower(language))
QUALIFY row_number() OVER (PARTITION BY language_filter ORDER BY stars DESC, repo_id) <= 30
