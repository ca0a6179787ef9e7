-- uses: search_entries, instants
SELECT payload_id, position, league, run_at, team_query,
       coalesce(entry ->> 'webUrl', '') AS url, coalesce(entry ->> 'webTitle', '') AS title,
       coalesce(entry ->> '$.fields.trailText', '') AS description,
       left(coalesce(entry ->> '$.fields.bodyText', ''), 5000) AS content,
       'The Ombrel' AS source_name, 'the-ombrel' AS source_id, entry ->> '$.fields.byline' AS author,
       instant AS published_at, entry ->> '$.fields.thumbnail' AS url_to_image
FROM search_entries LEFT JOIN instants ON written = (entry ->> 'webPublicationDate')
WHERE kind = 'fulltext'
