-- uses: silver_news_articles
WITH texts AS (
    SELECT league, article_url, team_name, lower(title || ' ' || coalesce(description, '')) AS text FROM silver_news_articles
), inside AS MATERIALIZED (
    SELECT league, article_url, canonical_name, text, lower(alias) AS phrase
    FROM texts JOIN team_aliases USING (league)
    WHERE alias <> '' AND contains(text, lower(alias))
), named AS (
    SELECT league, article_url, canonical_name, min(instr(text, phrase)) AS first_pos
    FROM inside
    WHERE list_bool_or(list_transform(
        list_filter(range(1, length(text) + 1), lambda i: substr(text, i, length(phrase)) = phrase),
        lambda i: NOT regexp_matches(substr(' ' || text, i, 1) || substr(text, i + length(phrase), 1), '[\pL\p{Nd}_]')))
    GROUP BY ALL
)
SELECT league, article_url, coalesce(canonical_name, texts.team_name) AS team_name,
       coalesce(named.first_pos, 100000)::INT AS first_pos, canonical_name IS NULL AS is_fallback
FROM texts LEFT JOIN named USING (league, article_url)
