-- uses: match_feed_flatten
SELECT * EXCLUDE (payload_id, position)
FROM (SELECT * FROM raw_matches UNION ALL BY NAME SELECT * FROM match_feed_flatten WHERE season = 2026)
QUALIFY row_number() OVER (PARTITION BY league, id ORDER BY ingested_at DESC, payload_id DESC NULLS LAST, position DESC) = 1
