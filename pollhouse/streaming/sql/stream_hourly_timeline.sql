-- Events per hour, each by its first record that has an id and a type.
WITH firsts AS (
    SELECT $parsed_created_at AS moment
    FROM event_records
    WHERE id <> '' AND type <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS events FROM firsts WHERE moment IS NOT NULL GROUP BY ALL
