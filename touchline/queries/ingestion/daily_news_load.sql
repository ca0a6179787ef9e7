-- uses: chosen_articles
SELECT * EXCLUDE (is_incoming)
FROM (
    SELECT *, false AS is_incoming FROM raw_news_articles
    UNION ALL BY NAME
    SELECT url, league, title, description, content, source_name, source_id, author,
           replace(strftime(make_timestamp(epoch_us(published_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS published_at,
           url_to_image, team_query, url_hash, run_at AS ingested_at, true AS is_incoming
    FROM chosen_articles
)
QUALIFY row_number() OVER (PARTITION BY league, url ORDER BY ingested_at DESC, is_incoming DESC) = 1
