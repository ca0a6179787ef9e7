-- uses: matchweek_standings
SELECT league, matchweek_number, side,
       row_number() OVER (PARTITION BY league, matchweek_number, side
           ORDER BY direction * round(avg_sentiment_score, 9) DESC, direction * position)::INT AS list_rank,
       team_name, avg_sentiment_score, article_count
FROM (SELECT *, unnest(['positive', 'negative']) AS side, unnest([1, -1]) AS direction FROM matchweek_standings)
QUALIFY list_rank <= 5
