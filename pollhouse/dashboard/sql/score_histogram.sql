WITH scores AS (
    SELECT score, min(score::BIGINT) OVER () AS low,
           ceil((max(score::BIGINT) OVER () - min(score) OVER () + 1) / 30)::BIGINT AS width
    FROM $score_vs_comments
), binned AS (
    SELECT ((score - low) // width)::INT AS bin, low, width FROM scores
)
SELECT bin, low + bin * width AS lower_edge, low + bin * width + width AS upper_edge, count(*) AS stories
FROM binned
GROUP BY ALL
