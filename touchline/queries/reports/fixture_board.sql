-- uses: current_matches
SELECT p.league, match_id, model_version, p.matchday,
       row_number() OVER (PARTITION BY p.league, model_version, p.matchday
           ORDER BY p.utc_date NULLS LAST, match_id)::INT AS board_order,
       p.utc_date, p.home_team_name, p.away_team_name, p_home, p_draw, p_away,
       coalesce(status = 'FINISHED', false) AS played, score_home, score_away,
       coalesce(p.matchday = min(p.matchday) FILTER (status <> 'FINISHED') OVER (PARTITION BY p.league, model_version), false)
           AS is_next_week
FROM fixture_predictions p JOIN current_matches m ON m.league = p.league AND m.id = match_id
WHERE p.matchday IS NOT NULL
