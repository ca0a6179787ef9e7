-- uses: fact_team_sentiment
SELECT league, match_id, is_home, team_name, lower(team_name) AS search_name,
       row_number() OVER (PARTITION BY league, team_name ORDER BY matchweek_number, match_id, is_home DESC)::INT AS match_number,
       matchweek_number, result, goals_for, goals_against, points, goal_difference, cumulative_points, cumulative_gd,
       avg_sentiment_score, article_count, next_sentiment, next_article_count
FROM fact_team_sentiment
LEFT JOIN (
    SELECT league, team_name, f.matchweek_number - 1 AS matchweek_number, any_value(avg_sentiment_score) AS next_sentiment,
           any_value(article_count) AS next_article_count
    FROM fact_team_sentiment f GROUP BY league, team_name, f.matchweek_number
) USING (league, team_name, matchweek_number)
