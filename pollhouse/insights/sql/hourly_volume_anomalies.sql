WITH counted AS $hourly_timeline, calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counted
), compared AS (
    SELECT hour_start, coalesce(counted.events, 0) AS events,
           quantile_disc(coalesce(counted.events, 0), 0.5) OVER week_before AS baseline,
           count(*) OVER week_before AS days
    FROM calendar LEFT JOIN counted USING (hour_start)
    WINDOW week_before AS (PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, events, baseline, CASE WHEN events > baseline THEN 'burst' ELSE 'drop' END AS kind
FROM compared
WHERE days = 7 AND baseline > 0 AND (events > 3 * baseline OR 3 * events < baseline)
