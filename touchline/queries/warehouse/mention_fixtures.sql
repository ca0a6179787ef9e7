-- uses: alias_mentions, silver_fixtures
SELECT league, article_url, team_name, published_at, coming.id AS next_fixture_id, coming.matchday AS next_matchweek,
       coming.match_date AS next_kickoff, previous_fixture_id
FROM (
    SELECT m.league, article_url, m.team_name, published_at,
           first(f ORDER BY match_date, id) FILTER (match_date >= published_at) AS coming,
           first(id ORDER BY match_date DESC, id) FILTER (match_date < published_at) AS previous_fixture_id
    FROM alias_mentions m
    JOIN silver_news_articles USING (league, article_url)
    LEFT JOIN (SELECT league, unnest([home_team, away_team]) AS club, id, matchday, match_date FROM silver_fixtures) f
        ON f.league = m.league AND f.club = m.team_name
    GROUP BY ALL
)
