-- uses: rss_item_scan, search_terms
SELECT payload_id, position, team_query, league, run_at, link AS url, md5(link) AS url_hash,
       title, description, description AS content, source_name, published_at
FROM rss_item_scan JOIN search_terms USING (league)
WHERE contains(lower(title || ' ' || description), lower(team_query))
