-- uses: column_constraints
SELECT league, table_name, coalesce(any_value(n), 0) AS row_count, count(*) FILTER (NOT passed) AS failed_constraints
FROM column_constraints
LEFT JOIN (
    SELECT league, table_name, count(*) AS n
    FROM (
        SELECT league, 'silver_fixtures' AS table_name FROM silver_fixtures
        UNION ALL SELECT league, 'silver_matches' FROM silver_matches
        UNION ALL SELECT league, 'silver_news_articles' FROM silver_news_articles
        UNION ALL SELECT league, 'article_polarity' FROM article_polarity
        UNION ALL SELECT league, 'dim_team' FROM dim_team
        UNION ALL SELECT league, 'dim_matchweek' FROM dim_matchweek
        UNION ALL SELECT league, 'fact_team_sentiment' FROM fact_team_sentiment
    )
    GROUP BY ALL
) USING (league, table_name)
GROUP BY ALL
