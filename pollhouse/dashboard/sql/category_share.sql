SELECT event_type AS value, events AS count, events / sum(events) OVER () AS share FROM $event_type_counts
