WITH days AS $mart_combined_activity, pairs AS (
    SELECT date_diff('day', stories.activity_date, events.activity_date) AS lag_days,
           stories.hn_stories, events.github_events
    FROM days AS stories
    JOIN days AS events
        ON events.activity_date >= stories.activity_date - INTERVAL 3 DAY
        AND events.activity_date <= stories.activity_date + INTERVAL 3 DAY
)
SELECT lag_days::INT AS lag_days, count(hn_stories) AS day_pairs,
       CASE WHEN count(DISTINCT hn_stories) > 1 AND count(DISTINCT github_events) > 1
            THEN corr(hn_stories, github_events) END AS correlation
FROM range(-3, 4) AS lags (lag_days) LEFT JOIN pairs USING (lag_days)
GROUP BY lags.lag_days
