-- The daily activity, with the two stored tables standing for what they hold after the load.
WITH loaded_events AS $ingest_events, loaded_stories AS $ingest_stories
SELECT * FROM (
    WITH github_events_raw AS (SELECT * FROM loaded_events), hn_stories_raw AS (SELECT * FROM loaded_stories)
    SELECT * FROM $mart_combined_activity
)
