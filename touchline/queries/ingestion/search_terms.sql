-- The clubs that each league searches news for, and in which order.
SELECT league, news_name AS team_query, min(search_order) AS search_order
FROM team_name_lookup WHERE search_order IS NOT NULL GROUP BY ALL
