-- uses: search_entries, instants
SELECT payload_id, position, league, run_at, team_query,
       coalesce(entry ->> 'url', '') AS url, coalesce(entry ->> 'title', '') AS title, '' AS description, '' AS content,
       coalesce(entry ->> 'domain', '') AS source_name, NULL::VARCHAR AS source_id, NULL::VARCHAR AS author,
       instant AS published_at, entry ->> 'socialimage' AS url_to_image
FROM search_entries LEFT JOIN instants ON written = (entry ->> 'seendate')
WHERE kind = 'headline'
