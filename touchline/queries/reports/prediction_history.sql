-- uses: title_board
SELECT *
FROM title_forecast_runs SEMI JOIN title_board USING (league, model_version)
QUALIFY scored_at = max(scored_at) OVER (PARTITION BY league, season, matchweek)
