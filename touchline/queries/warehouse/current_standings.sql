-- uses: team_results
SELECT league, team_name,
       row_number() OVER (PARTITION BY league ORDER BY current_points DESC, current_gd DESC, team_name)::INT AS position,
       * EXCLUDE (league, team_name)
FROM (
    SELECT league, team_name, arg_max(matchweek_number, match_number) AS last_matchweek, count(*) AS played,
           count(*) FILTER (result = 'W') AS wins, count(*) FILTER (result = 'D') AS draws,
           count(*) FILTER (result = 'L') AS losses, sum(coalesce(goals_for, 0))::BIGINT AS goals_for,
           sum(coalesce(goals_against, 0))::BIGINT AS goals_against,
           arg_max(cumulative_points, match_number) AS current_points, arg_max(cumulative_gd, match_number) AS current_gd,
           max(cumulative_gd) AS peak_gd, right(string_agg(result, ' ' ORDER BY match_number), 9) AS form
    FROM team_results
    GROUP BY league, team_name
)
