SELECT domain, story_count AS stories FROM $int_hn_domain_stats ORDER BY stories DESC, domain LIMIT 10
