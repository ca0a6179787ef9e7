-- uses: instants
SELECT DISTINCT league, url, ingested_at, published_at, instant AS published_utc,
       coalesce(instant >= TIMESTAMPTZ '2026-08-15 00:00:00+00', false) AS in_season
FROM raw_news_articles LEFT JOIN instants ON written = published_at
