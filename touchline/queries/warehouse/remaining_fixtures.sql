-- uses: current_matches
SELECT league, id AS match_id, matchday, utc_date, status, home_team, away_team
FROM current_matches
WHERE season = 2026 AND status <> 'FINISHED'
