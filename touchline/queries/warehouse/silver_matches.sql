-- uses: named_matches
SELECT league, id, season, matchday, status, utc_date AS match_date, home_team, away_team, home_team_id, away_team_id,
       home_team_short, away_team_short, home_team_tla, away_team_tla, home_team_crest, away_team_crest,
       score_home::INT AS home_goals, score_away::INT AS away_goals,
       score_home_ht::INT AS home_goals_ht, score_away_ht::INT AS away_goals_ht, score_winner, last_updated, ingested_at,
       CASE WHEN score_home > score_away THEN 'W' WHEN score_home = score_away THEN 'D' ELSE 'L' END AS home_result,
       CASE WHEN score_home < score_away THEN 'W' WHEN score_home = score_away THEN 'D' ELSE 'L' END AS away_result,
       CASE home_result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS home_points,
       CASE away_result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS away_points,
       home_goals - away_goals AS home_gd, away_goals - home_goals AS away_gd
FROM named_matches
WHERE status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY league, id ORDER BY ingested_at DESC) = 1
