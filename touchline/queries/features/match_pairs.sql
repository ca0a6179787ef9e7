-- uses: model_training_frame
SELECT league, next_id AS match_id, h.season, h.team AS home_team, a.team AS away_team, h.id AS home_previous_id,
       a.id AS away_previous_id, h.elo_rating AS home_elo, a.elo_rating AS away_elo, h.elo_rating - a.elo_rating AS elo_gap,
       (instr('WDL', h.next_result) - 1)::INT AS outcome
FROM model_training_frame h JOIN model_training_frame a USING (league, next_id)
WHERE h.is_home = 1 AND a.is_home = 0
