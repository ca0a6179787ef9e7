-- uses: fact_team_sentiment
SELECT league, match_id, is_home, team_name, matchweek_number, avg_sentiment_score, article_count, points, goal_difference,
       count(*) OVER week >= 4 AND count(DISTINCT round(avg_sentiment_score, 9) + 0) OVER week >= 2 AS week_comparable,
       count(*) OVER (PARTITION BY league, team_name) >= 3 AS team_comparable
FROM fact_team_sentiment
WHERE article_count >= 8
WINDOW week AS (PARTITION BY league, matchweek_number)
