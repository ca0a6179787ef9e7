-- uses: current_matches
-- The stored forecasts of finished matches, with the outcome.
SELECT league, match_id, model_version, p.matchday, p_home, p_draw, p_away,
       CASE WHEN score_home > score_away THEN 0 WHEN score_home = score_away THEN 1 ELSE 2 END AS outcome
FROM fixture_predictions p JOIN (SELECT *, id AS match_id FROM current_matches) USING (league, match_id)
WHERE status = 'FINISHED' AND score_home IS NOT NULL AND score_away IS NOT NULL
