-- Every item of each complete RSS feed. DuckDB has no XML reader, so this covers feeds whose
-- elements hold either one CDATA section or text with the usual entities.
SELECT payload_id, league, run_at, request_url, position,
       texts[1] AS link, texts[2] AS title, texts[3] AS description, texts[4] AS pub_date
FROM (
    SELECT *, list_transform(
        list_transform(['link', 'title', 'description', 'pubDate'],
                       lambda tag: regexp_extract(item, '(?s)<' || tag || '>(.*?)</' || tag || '>', 1)),
        lambda raw: CASE WHEN raw LIKE '<![CDATA[%]]>' THEN raw[10:-4]
            ELSE raw.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                    .regexp_replace('&(apos|#x27|#39);', '''', 'g').replace('&amp;', '&') END) AS texts
    FROM (
        SELECT payload_id, league, run_at, request_url, unnest(items) AS item,
               (generate_subscripts(items, 1) - 1)::INT AS position
        FROM (SELECT *, regexp_extract_all(body, '(?s)<item>.*?</item>|<item/>') AS items
              FROM news_feed WHERE kind = 'rss' AND regexp_matches(body, '</channel>\s*</rss>\s*$'))
    )
)
