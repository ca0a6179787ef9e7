-- uses: fact_team_sentiment
SELECT league, matchweek_number, count(*) AS team_rows, sum(coalesce(goals_for, 0))::BIGINT AS total_goals,
       sum(article_count)::BIGINT AS total_articles, avg(avg_sentiment_score) AS avg_sentiment,
       count(*) FILTER (article_count >= 8) AS well_covered
FROM fact_team_sentiment
GROUP BY ALL
