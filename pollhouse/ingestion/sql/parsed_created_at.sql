-- Expression: the ISO 8601 text in the column created_at as a UTC time.
CASE WHEN regexp_full_match(
    created_at, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
) THEN
    TRY_CAST(regexp_extract(created_at, '^.{10}([T ][\d:.]+)?') AS TIMESTAMP) - to_minutes(
        CASE regexp_extract(created_at, '^.{11}[\d:.]+([+-])', 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * (
            60 * coalesce(TRY_CAST(regexp_extract(created_at, '^.{11}[\d:.]+[+-](\d\d)', 1) AS INT), 0)
            + coalesce(TRY_CAST(regexp_extract(created_at, '^.{11}[\d:.]+[+-]\d\d:?(\d\d)', 1) AS INT), 0)
        )
    )
END
