SELECT * FROM $stg_hn_stories WHERE score >= 10 AND story_type IN ('story', 'show')
