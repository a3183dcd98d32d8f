SELECT story_type, count(*) AS stories FROM $stg_hn_stories WHERE score >= 0 AND story_type IS NOT NULL GROUP BY ALL
