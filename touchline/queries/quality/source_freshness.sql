-- uses: live_leagues
SELECT league, source, last_loaded,
       (epoch_us(TIMESTAMPTZ '2027-01-04 09:00:00+00') - epoch_us(last_loaded)) / 86400e6 AS age_days,
       CASE WHEN age_days IS NULL OR age_days > error_after THEN 'error' WHEN age_days > warn_after THEN 'warn'
            ELSE 'pass' END AS status
FROM (
    SELECT league, 'raw_matches' AS source, 8 AS warn_after, 30 AS error_after,
           (SELECT max(ingested_at) FROM raw_matches WHERE league = l.league) AS last_loaded
    FROM live_leagues l
    UNION ALL
    SELECT league, 'raw_news_articles', 2, 14, (SELECT max(ingested_at) FROM raw_news_articles WHERE league = l.league)
    FROM live_leagues l
)
