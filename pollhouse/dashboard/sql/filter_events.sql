SELECT * FROM $with_date_and_hour
WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND actor_login IN ('vorlo-sync[bot]', 'mirzavel', 'tokundra')
