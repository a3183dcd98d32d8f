SELECT hn_id, title, score, comment_count, author, domain, story_type
FROM $stg_hn_stories
WHERE regexp_matches(title, 'café|quer(y|ies)|^zu', 'i') OR regexp_matches(author, 'café|quer(y|ies)|^zu', 'i')
