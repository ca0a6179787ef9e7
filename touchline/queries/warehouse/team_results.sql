-- uses: silver_matches
-- Both sides of every finished match, with running totals.
SELECT *, row_number() OVER club AS match_number, (sum(points) OVER club)::BIGINT AS cumulative_points,
       (sum(coalesce(goal_difference, 0)) OVER club)::BIGINT AS cumulative_gd
FROM (
    SELECT league, id AS match_id, true AS is_home, home_team AS team_name, matchday AS matchweek_number,
           home_result AS result, home_goals AS goals_for, away_goals AS goals_against, home_points AS points,
           home_gd AS goal_difference
    FROM silver_matches
    UNION ALL
    SELECT league, id, false, away_team, matchday, away_result, away_goals, home_goals, away_points, away_gd
    FROM silver_matches
)
WHERE team_name IS NOT NULL AND matchweek_number IS NOT NULL
WINDOW club AS (PARTITION BY league, team_name ORDER BY matchweek_number, match_id, is_home DESC)
