SELECT hn_id, score, comment_count, title, author, domain, story_type FROM $stg_hn_stories WHERE score >= 0
