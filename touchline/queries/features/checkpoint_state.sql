-- uses: team_form, elo_match_ratings
SELECT league, f.season, "checkpoint", team, f.matchday AS last_matchday,
       CASE is_home WHEN 1 THEN home_elo_after ELSE away_elo_after END AS elo_rating, remaining,
       rolling_points_5, rolling_gd_5, season_points, season_gd, season_position, win_rate, games_played,
       rolling_goals_for_5, rolling_goals_against_5, recent_win_streak
FROM (
    SELECT *, count(*) FILTER (matchday > "checkpoint") OVER (PARTITION BY league, season, team, "checkpoint") AS remaining
    FROM (SELECT *, unnest([5, 10, 15, 20, 25, 30, 35]) AS "checkpoint" FROM team_form WHERE season BETWEEN 2020 AND 2025)
) f
JOIN elo_match_ratings USING (league, id)
WHERE f.matchday <= "checkpoint"
QUALIFY row_number() OVER (PARTITION BY league, f.season, team, "checkpoint" ORDER BY f.matchday DESC, id DESC) = 1
