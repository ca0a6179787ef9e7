-- uses: team_results, team_week_sentiment, dim_team, dim_matchweek
SELECT league, match_id, is_home, team_key, matchweek_key, team_name, matchweek_number, result, goals_for,
       goals_against, points, goal_difference, coalesce(s.avg_sentiment_score, 0) AS avg_sentiment_score,
       coalesce(s.article_count, 0) AS article_count, cumulative_points, cumulative_gd
FROM team_results
LEFT JOIN team_week_sentiment s USING (league, team_name, matchweek_number)
LEFT JOIN dim_team USING (league, team_name)
LEFT JOIN dim_matchweek USING (league, matchweek_number)
