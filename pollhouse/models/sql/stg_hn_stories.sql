SELECT hn_id, title, url, $link_domain AS domain, score, author, comment_count, story_type, time_posted,
       time_posted::DATE AS posted_day, ingested_at
FROM hn_stories_raw
WHERE hn_id IS NOT NULL AND trim(title, ' ') <> ''
