-- uses: usable_history
WITH sides AS (
    SELECT *, goals_for - goals_against AS gd, ['L', 'D', 'W'][2 + sign(gd)] AS result,
           [0, 1, 3][2 + sign(gd)]::BIGINT AS points
    FROM (
        SELECT league, id, home_team_name AS team, season, matchday, away_team_name AS opponent, 1::BIGINT AS is_home,
               score_home AS goals_for, score_away AS goals_against
        FROM usable_history
        UNION ALL
        SELECT league, id, away_team_name, season, matchday, home_team_name, 0, score_away, score_home FROM usable_history
    )
), running AS (
    SELECT *, (sum(goals_for) OVER club)::BIGINT AS season_goals_for,
           (sum(goals_against) OVER club)::BIGINT AS season_goals_against,
           (sum(points) OVER recent)::DOUBLE AS rolling_points_5, (sum(gd) OVER recent)::DOUBLE AS rolling_gd_5,
           (sum(points) OVER club)::BIGINT AS season_points, (sum(gd) OVER club)::BIGINT AS season_gd,
           avg(goals_for) OVER recent AS scored, avg(goals_against) OVER recent AS conceded,
           string_agg(result, '') OVER club AS run
    FROM sides
    WINDOW club AS (PARTITION BY league, season, team ORDER BY matchday, id), recent AS (club ROWS 4 PRECEDING)
)
SELECT * EXCLUDE (scored, conceded, run),
       row_number() OVER (PARTITION BY league, season, matchday
           ORDER BY season_points DESC, season_gd DESC, season_goals_for DESC, team, id) AS season_position,
       (length(run) - length(replace(run, 'W', ''))) / length(run) AS win_rate, length(run) AS games_played,
       scored AS rolling_goals_for_5, conceded AS rolling_goals_against_5,
       length(run) - length(rtrim(run, 'W')) AS recent_win_streak
FROM running
