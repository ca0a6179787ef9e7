-- uses: team_form, elo_match_ratings
SELECT f.league, f.id, f.team, f.season, f.matchday, n.id AS next_id, n.result AS next_result, n.is_home,
       CASE n.is_home WHEN 1 THEN home_elo ELSE away_elo END AS elo_rating,
       (2 * n.is_home - 1) * (home_elo - away_elo) AS elo_diff,
       f.rolling_points_5, f.rolling_gd_5, f.season_points, f.season_gd, f.season_position, f.win_rate, f.games_played,
       f.rolling_goals_for_5, f.rolling_goals_against_5, f.recent_win_streak,
       count(*) OVER () / (3 * count(*) OVER (PARTITION BY n.result)) AS class_weight
FROM team_form f
JOIN team_form n ON (n.league, n.season, n.team, n.games_played) = (f.league, f.season, f.team, f.games_played + 1)
JOIN team_form z ON (z.league, z.season, z.team, z.games_played) = (f.league, f.season, f.team, f.games_played + 2)
JOIN elo_match_ratings e ON e.league = n.league AND e.id = n.id
