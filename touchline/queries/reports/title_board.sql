WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY win_probability DESC NULLS LAST, team_name)::INT AS board_rank
    FROM title_forecast_runs r
    WHERE (scored_at, season, matchweek, model_version) = (
        SELECT max((scored_at, season, matchweek, model_version)) FROM title_forecast_runs WHERE league = r.league)
)
SELECT league, team_name, board_rank, season, matchweek, model_version, win_probability, avg_final_points, avg_final_rank,
       top4_probability, relegation_probability, points_p10, points_p90, total_probability, leader_gap, top4_locks
FROM latest
JOIN (
    SELECT league, sum(coalesce(win_probability, 0)) AS total_probability,
           max(win_probability) FILTER (board_rank = 1) - max(win_probability) FILTER (board_rank = 2) AS leader_gap,
           count(*) FILTER (top4_probability > 0.9) AS top4_locks
    FROM latest GROUP BY league
) USING (league)
