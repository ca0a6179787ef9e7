-- uses: fact_team_sentiment
WITH offences(league, check_name, weight) AS (
    SELECT league, 'pre_match', 1 FROM article_polarity JOIN silver_news_articles USING (league, article_url)
    WHERE next_kickoff < published_at
    UNION ALL
    SELECT league, 'head_to_head_cancels', 1 FROM article_polarity WHERE is_head_to_head
    GROUP BY league, article_url HAVING sum(polarity) <> 0
    UNION ALL
    SELECT league, 'round_ups_excluded', 1 FROM article_polarity WHERE teams_mentioned >= 3 AND polarity <> 0
    UNION ALL
    SELECT league, 'points_never_fall', 1 FROM fact_team_sentiment
    QUALIFY cumulative_points < lag(cumulative_points) OVER (
        PARTITION BY league, team_name ORDER BY matchweek_number, match_id, is_home DESC)
    UNION ALL
    SELECT league, 'points_match_result', 1 FROM fact_team_sentiment WHERE result || points NOT IN ('W3', 'D1', 'L0')
    UNION ALL
    SELECT league, 'sentiment_in_range', 1 FROM fact_team_sentiment WHERE abs(avg_sentiment_score) > 1
    UNION ALL
    SELECT league, 'two_rows_per_match', 1 FROM fact_team_sentiment
    UNION ALL
    SELECT league, 'two_rows_per_match', -2 FROM silver_matches WHERE home_goals IS NOT NULL
    UNION ALL
    SELECT league, 'plain_aliases', 1 FROM team_aliases WHERE NOT regexp_full_match(alias, '[A-Za-z ''&]+')
)
SELECT league, check_name, abs(coalesce(sum(weight), 0))::BIGINT AS observed, observed = 0 AS passed
FROM (
    SELECT league, unnest(['pre_match', 'head_to_head_cancels', 'round_ups_excluded', 'points_never_fall',
                           'points_match_result', 'sentiment_in_range', 'two_rows_per_match', 'plain_aliases']) AS check_name
    FROM (SELECT league FROM raw_matches UNION SELECT league FROM raw_news_articles UNION SELECT league FROM team_aliases)
) LEFT JOIN offences USING (league, check_name)
GROUP BY league, check_name
