SELECT event_hour, count(*) AS events FROM $with_date_and_hour WHERE created_at IS NOT NULL GROUP BY ALL
