-- The leagues that have live matches or news.
SELECT DISTINCT league FROM (SELECT league FROM raw_matches UNION ALL SELECT league FROM raw_news_articles)
