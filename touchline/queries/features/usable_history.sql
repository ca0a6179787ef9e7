-- Past matches with a matchday, a score and two different clubs.
SELECT * FROM historical_matches
WHERE matchday IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL AND home_team_name <> away_team_name
