-- uses: fact_team_sentiment, live_leagues
WITH cells AS (
    SELECT league, 'silver_matches' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(id|home_team|away_team|matchday|home_result|away_result)$')::VARCHAR FROM silver_matches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
    UNION ALL
    SELECT league, 'silver_news_articles' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(article_url|title|team_name)$')::VARCHAR FROM silver_news_articles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
    UNION ALL
    SELECT league, 'silver_fixtures' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(id|match_date|home_team|away_team)$')::VARCHAR FROM silver_fixtures)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
    UNION ALL
    SELECT league, 'article_polarity' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(article_url|team_name|polarity|next_fixture_id)$')::VARCHAR FROM article_polarity)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
    UNION ALL
    SELECT league, 'dim_team' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(team_key|team_name)$')::VARCHAR FROM dim_team)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
    UNION ALL
    SELECT league, 'dim_matchweek' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(matchweek_key|matchweek_number)$')::VARCHAR FROM dim_matchweek)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
    UNION ALL
    SELECT league, 'fact_team_sentiment' AS table_name, column_name, cell
    FROM (SELECT league, COLUMNS('^(team_name|matchweek_number|result|points)$')::VARCHAR FROM fact_team_sentiment)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (league))))
), rules(table_name, rule, column_names) AS (VALUES
    ('silver_matches', 'not_null', ['id', 'home_team', 'away_team', 'matchday']),
    ('silver_news_articles', 'not_null', ['article_url', 'title', 'team_name']),
    ('silver_fixtures', 'not_null', ['id', 'match_date', 'home_team', 'away_team']),
    ('article_polarity', 'not_null', ['article_url', 'team_name']),
    ('dim_team', 'not_null', ['team_key', 'team_name']),
    ('dim_matchweek', 'not_null', ['matchweek_key', 'matchweek_number']),
    ('fact_team_sentiment', 'not_null', ['team_name', 'matchweek_number']),
    ('silver_matches', 'unique', ['id']),
    ('silver_news_articles', 'unique', ['article_url']),
    ('silver_fixtures', 'unique', ['id']),
    ('dim_team', 'unique', ['team_key', 'team_name']),
    ('dim_matchweek', 'unique', ['matchweek_key']),
    ('silver_matches', 'accepted_values', ['home_result', 'away_result']),
    ('fact_team_sentiment', 'accepted_values', ['result', 'points']),
    ('article_polarity', 'accepted_values', ['polarity']),
    ('article_polarity', 'relationship', ['next_fixture_id']),
    ('fact_team_sentiment', 'relationship', ['team_name'])
), counted AS (
    SELECT league, table_name, column_name, cell, count(*) AS n,
           (league, column_name, cell) IN (
               SELECT (league, 'next_fixture_id', id::VARCHAR) FROM silver_fixtures
               UNION ALL SELECT (league, 'team_name', team_name) FROM dim_team) AS has_parent
    FROM cells GROUP BY league, table_name, column_name, cell
)
SELECT league, table_name, column_name, rule,
       coalesce(sum(CASE
           WHEN cell IS NULL THEN CASE rule WHEN 'not_null' THEN n END
           WHEN rule = 'unique' AND n > 1 THEN 1
           WHEN rule = 'relationship' AND NOT has_parent THEN n
           WHEN rule = 'accepted_values' AND NOT list_contains(CASE column_name
               WHEN 'points' THEN ['0', '1', '3'] WHEN 'polarity' THEN ['-1', '0', '1'] ELSE ['W', 'D', 'L'] END, cell) THEN n
       END), 0)::BIGINT AS observed,
       observed = 0 AS passed
FROM (
    SELECT league, table_name, rule, unnest(column_names) AS column_name
    FROM (SELECT *, unnest((SELECT list(league) FROM live_leagues)) AS league FROM rules)
) LEFT JOIN counted USING (league, table_name, column_name)
GROUP BY league, table_name, column_name, rule
