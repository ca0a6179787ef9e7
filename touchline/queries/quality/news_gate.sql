-- uses: instants, search_terms
WITH counts AS (
    SELECT league, count(url) - count(title) AS null_title, count(url) - count(published_at) AS null_published_at,
           count(url) - count(team_query) AS null_team_query, count(ingested_at) - count(url) AS null_url,
           count(team_query) - count(search_order) AS unknown_team_query,
           count(*) FILTER (instant < TIMESTAMPTZ '2026-08-15 00:00:00+00') AS before_season, count(url) AS row_count
    FROM (SELECT league FROM raw_news_articles UNION SELECT league FROM team_name_lookup)
    LEFT JOIN (
        SELECT * FROM raw_news_articles QUALIFY row_number() OVER (PARTITION BY league, url ORDER BY ingested_at DESC) = 1
    ) USING (league)
    LEFT JOIN search_terms USING (league, team_query)
    LEFT JOIN instants ON written = published_at
    GROUP BY league
)
SELECT league, check_name, observed,
       CASE check_name WHEN 'row_count' THEN observed BETWEEN 1 AND 100000 ELSE observed = 0 END AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (league)) INTO NAME check_name VALUE observed)
