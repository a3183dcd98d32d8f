SELECT event_type, events / sum(events) OVER () AS share
FROM (SELECT * FROM $event_type_counts ORDER BY events DESC, event_type LIMIT 8)
