-- uses: chosen_articles
SELECT league, run_at, url, team_query, kind, payload_id, position, title, source_name, published_at FROM chosen_articles
