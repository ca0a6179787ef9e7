-- uses: elo_fixture_probabilities
WITH incoming AS (
    SELECT league, match_id, 'elo_v2' AS model_version, 2026 AS season, matchday::INT AS matchday, utc_date,
           home_team AS home_team_name, away_team AS away_team_name, p_home, p_draw, p_away,
           TIMESTAMPTZ '2027-01-07 09:00:00+00' AS predicted_at
    FROM elo_fixture_probabilities JOIN remaining_fixtures USING (league, match_id, home_team, away_team)
    WHERE league IN (SELECT league FROM current_standings)
)
SELECT *
FROM (FROM incoming UNION ALL BY NAME FROM fixture_predictions ANTI JOIN incoming USING (league, match_id, model_version))
