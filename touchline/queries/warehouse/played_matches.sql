-- uses: spellings, current_matches
SELECT *
FROM (
    SELECT m.league, 'history' AS origin, id, season, matchday, coalesce(h.canonical_name, home_team_name) AS home_team,
           coalesce(a.canonical_name, away_team_name) AS away_team, score_home, score_away
    FROM historical_matches m
    LEFT JOIN spellings h ON h.league = m.league AND h.name = home_team_name
    LEFT JOIN spellings a ON a.league = m.league AND a.name = away_team_name
    UNION ALL
    SELECT league, 'live', id, season, matchday, home_team, away_team, score_home, score_away
    FROM current_matches WHERE status = 'FINISHED'
)
WHERE matchday IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL AND home_team <> away_team
