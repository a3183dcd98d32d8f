SELECT item_id, count(*) AS polls, count(*) FILTER (position <= 10) AS top_ten_polls, min(position) AS best_position,
       avg(position) AS avg_position, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM (
    SELECT * FROM $ranking_places
    WHERE position <= 100
    QUALIFY row_number() OVER (PARTITION BY poll_id, item_id ORDER BY position) = 1
)
GROUP BY item_id
