-- uses: spellings, instants
SELECT a.league, url AS article_url, title, description, content, source_name, instant AS published_at,
       coalesce(canonical_name, team_query) AS team_name, team_query AS original_team_query, ingested_at
FROM (
    SELECT * FROM raw_news_articles WHERE replace(title, ' ', '') <> ''
    QUALIFY row_number() OVER (PARTITION BY league, url ORDER BY ingested_at DESC) = 1
) a
LEFT JOIN spellings s ON s.league = a.league AND s.name = team_query
LEFT JOIN instants ON written = a.published_at
WHERE team_query IS NOT NULL
