-- uses: spellings
SELECT league, name, coalesce(s.canonical_name, name) AS canonical_name, s.canonical_name IS NOT NULL AS is_known,
       count(*) AS uses
FROM (
    SELECT league, unnest([home_team_name, away_team_name]) AS name FROM raw_matches
    UNION ALL SELECT league, unnest([home_team_name, away_team_name]) FROM historical_matches
    UNION ALL SELECT league, team_query FROM raw_news_articles
) LEFT JOIN spellings s USING (league, name)
WHERE name IS NOT NULL
GROUP BY ALL
