-- uses: fact_team_sentiment
SELECT league, matchweek_number,
       row_number() OVER (PARTITION BY league, matchweek_number
           ORDER BY cumulative_points DESC, cumulative_gd DESC, team_name, match_id, is_home DESC)::INT AS position,
       team_name, match_id, coalesce(nullif(short_name, ''), team_name) AS short_name,
       coalesce(nullif(tla, ''), upper(team_name[:3])) AS tla, crest_url, result, goals_for, goals_against, points,
       avg_sentiment_score, article_count, cumulative_points, cumulative_gd
FROM fact_team_sentiment JOIN dim_team USING (league, team_name)
