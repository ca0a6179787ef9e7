-- uses: spellings
-- Every load of every live match, with canonical names.
SELECT m.*, coalesce(h.canonical_name, home_team_name) AS home_team, coalesce(a.canonical_name, away_team_name) AS away_team
FROM raw_matches m
LEFT JOIN spellings h ON h.league = m.league AND h.name = home_team_name
LEFT JOIN spellings a ON a.league = m.league AND a.name = away_team_name
