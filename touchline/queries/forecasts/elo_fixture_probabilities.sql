-- uses: remaining_fixtures, elo_current_ratings, current_standings
WITH rated AS (SELECT * FROM elo_current_ratings SEMI JOIN current_standings USING (league, team_name))
SELECT * EXCLUDE (expected), 0.78 * expected AS p_home, 0.22::DOUBLE AS p_draw, 0.78 * (1 - expected) AS p_away
FROM (
    SELECT f.league, match_id, home_team, away_team, coalesce(h.elo_rating, 1500) AS home_elo,
           coalesce(a.elo_rating, 1500) AS away_elo, 1 / (1 + pow(10, (away_elo - home_elo - 90) / 400)) AS expected
    FROM remaining_fixtures f
    LEFT JOIN rated h ON h.league = f.league AND h.team_name = home_team
    LEFT JOIN rated a ON a.league = f.league AND a.team_name = away_team
)
