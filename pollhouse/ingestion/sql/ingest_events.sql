SELECT * FROM github_events_raw
UNION ALL
SELECT * EXCLUDE (poll_id, poll_fails)
FROM $polled_event_rows ANTI JOIN github_events_raw USING (event_id)
WHERE NOT poll_fails
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id) = 1
