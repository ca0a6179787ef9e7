-- uses: title_board, remaining_fixtures
SELECT league, coalesce(total, 0) AS total_probability, round(abs(total_probability - 1), 9) <= 0.01 AS sums_to_one,
       coalesce(missing, 0) AS missing_forecasts, missing IS NULL AS all_forecast
FROM (SELECT league FROM raw_matches UNION SELECT league FROM title_forecast_runs)
LEFT JOIN (SELECT league, total_probability AS total FROM title_board WHERE board_rank = 1) USING (league)
LEFT JOIN (
    SELECT league, count(*) AS missing
    FROM remaining_fixtures ANTI JOIN fixture_predictions USING (league, match_id) GROUP BY league
) USING (league)
