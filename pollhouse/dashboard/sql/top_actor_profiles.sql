SELECT actor_login, total_events AS events, event_types_used AS event_types, repos_touched AS repos
FROM $int_actor_activity
ORDER BY events DESC, actor_login
LIMIT 20
