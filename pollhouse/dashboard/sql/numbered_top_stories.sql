SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, hn_id)::INT AS position,
       hn_id, title, score, comment_count, author, domain, story_type
FROM $stg_hn_stories
QUALIFY position <= 25
