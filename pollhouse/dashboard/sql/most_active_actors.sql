SELECT actor_login, total_events AS events FROM $int_actor_activity ORDER BY events DESC, actor_login LIMIT 15
