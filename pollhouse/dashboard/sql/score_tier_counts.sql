SELECT CASE WHEN score >= 500 THEN 'Viral (500+)' WHEN score >= 100 THEN 'Popular (100-499)'
            WHEN score >= 10 THEN 'Moderate (10-99)' ELSE 'Low (<10)' END AS tier,
       count(*) AS stories
FROM hn_stories_raw
GROUP BY ALL
