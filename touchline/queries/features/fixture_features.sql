-- uses: remaining_fixtures, live_features
SELECT league, f.match_id, f.is_home, team_name, coalesce(s.elo_rating, 1500) AS elo_rating,
       coalesce(s.elo_rating, 1500) - max(coalesce(s.elo_rating, 1500)) OVER opponent AS elo_diff,
       coalesce(rolling_points_5, 5) AS rolling_points_5, coalesce(rolling_gd_5, 0) AS rolling_gd_5,
       coalesce(season_points, 0) AS season_points, coalesce(season_gd, 0) AS season_gd,
       coalesce(season_position, 10) AS season_position, coalesce(win_rate, 0.33) AS win_rate,
       coalesce(games_played, 1) AS games_played, coalesce(rolling_goals_for_5, 1) AS rolling_goals_for_5,
       coalesce(rolling_goals_against_5, 1) AS rolling_goals_against_5, coalesce(recent_win_streak, 0) AS recent_win_streak
FROM (
    SELECT league, match_id, unnest([1, 0])::BIGINT AS is_home, unnest([home_team, away_team]) AS team_name
    FROM remaining_fixtures
) f
LEFT JOIN (
    SELECT * FROM live_features QUALIFY games_played = max(games_played) OVER (PARTITION BY league, team_name)
) s USING (league, team_name)
WINDOW opponent AS (
    PARTITION BY league, f.match_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
