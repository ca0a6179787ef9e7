-- uses: named_matches
-- The latest load of every live match.
SELECT * FROM named_matches QUALIFY row_number() OVER (PARTITION BY league, id ORDER BY ingested_at DESC) = 1
