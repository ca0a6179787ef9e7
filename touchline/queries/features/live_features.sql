-- uses: team_results, elo_current_ratings
SELECT league, match_id, is_home, team_name, matchweek_number, coalesce(e.elo_rating, 1500) AS elo_rating,
       rolling_points_5, rolling_gd_5, cumulative_points AS season_points, cumulative_gd AS season_gd,
       row_number() OVER (PARTITION BY league, matchweek_number
           ORDER BY cumulative_points DESC, cumulative_gd DESC, goals DESC, team_name, match_number) AS season_position,
       (match_number - length(replace(run, 'W', ''))) / match_number AS win_rate, match_number AS games_played,
       rolling_goals_for_5, rolling_goals_against_5, match_number - length(rtrim(run, 'W')) AS recent_win_streak
FROM (
    SELECT *, (sum(points) OVER recent)::DOUBLE AS rolling_points_5,
           (sum(coalesce(goal_difference, 0)) OVER recent)::DOUBLE AS rolling_gd_5,
           avg(coalesce(goals_for, 0)) OVER recent AS rolling_goals_for_5,
           avg(coalesce(goals_against, 0)) OVER recent AS rolling_goals_against_5,
           sum(coalesce(goals_for, 0)) OVER club AS goals, string_agg(result, '') OVER club AS run
    FROM team_results
    WINDOW club AS (PARTITION BY league, team_name ORDER BY match_number), recent AS (club ROWS 4 PRECEDING)
) LEFT JOIN elo_current_ratings e USING (league, team_name)
