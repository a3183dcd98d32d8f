SELECT * FROM story_batch
WHERE hn_id IS NOT NULL AND title IS NOT NULL
  AND coalesce(length(author), 0) <= 255 AND coalesce(length(story_type), 0) <= 32
