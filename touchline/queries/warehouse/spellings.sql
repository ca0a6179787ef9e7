-- The canonical name of every spelling that the lookup knows.
SELECT league, name, min(canonical_name) AS canonical_name
FROM (SELECT league, unnest([api_name, news_name]) AS name, canonical_name FROM team_name_lookup)
GROUP BY ALL
