-- uses: news_fulltext_flatten, news_headline_flatten, rss_keyword_join, search_terms
-- The entry that each daily run keeps per url, with all its columns.
WITH searched AS (
    SELECT *
    FROM (SELECT *, 'fulltext' AS kind FROM news_fulltext_flatten UNION ALL SELECT *, 'headline' FROM news_headline_flatten)
    JOIN search_terms USING (league, team_query)
    WHERE url <> '' AND published_at >= TIMESTAMPTZ '2026-08-15 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY league, run_at, url ORDER BY search_order, team_query, kind, payload_id, position) = 1
), fallen_back AS (
    SELECT *, 'rss' AS kind
    FROM rss_keyword_join JOIN search_terms USING (league, team_query)
    ANTI JOIN searched AS served USING (league, run_at, team_query)
    ANTI JOIN searched AS taken USING (league, run_at, url)
    QUALIFY row_number() OVER (PARTITION BY league, run_at, url ORDER BY search_order, team_query, payload_id, position) = 1
)
SELECT * FROM (SELECT * FROM searched UNION ALL BY NAME SELECT * FROM fallen_back)
