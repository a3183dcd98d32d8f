SELECT seq, id AS hn_id, $stripped_title AS title, url,
       coalesce(TRY_CAST(trunc(TRY_CAST(score AS DOUBLE)) AS INT), 0) AS score, by_user AS author,
       coalesce(TRY_CAST(trunc(TRY_CAST(descendants AS DOUBLE)) AS INT), 0) AS comment_count,
       coalesce(type, 'story') AS story_type, $parsed_time_posted AS time_posted
FROM story_records
WHERE seq IN (SELECT seq FROM $validate_stories WHERE verdict = 'valid')
