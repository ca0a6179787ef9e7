-- uses: silver_news_articles
SELECT league, article_url, team_name,
       left(regexp_replace(
           array_to_string(list_filter([title, description], lambda part: regexp_matches(part, '[^\s\pZ\x0b\x85]')), ' '),
           '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), 500) AS scoring_text
FROM silver_news_articles ANTI JOIN sentiment_scores USING (league, article_url)
WHERE scoring_text <> ''
