SELECT league, team_name, season, matchweek, model_version, total_simulations, simulations_won, win_probability,
       CASE WHEN is_wide THEN top4_probability END AS top4_probability,
       CASE WHEN is_wide THEN relegation_probability END AS relegation_probability, avg_final_points, avg_final_rank,
       CASE WHEN is_wide THEN points_p10 END AS points_p10, CASE WHEN is_wide THEN points_p90 END AS points_p90, scored_at
FROM (SELECT *, scored_at >= TIMESTAMPTZ '2026-09-28 00:00:00+00' AS is_wide FROM title_forecast_runs)
QUALIFY scored_at = max(scored_at) OVER (PARTITION BY league, season, matchweek, model_version)
