-- uses: rss_entries, instants
SELECT payload_id, position, league, run_at, link, title, description, instant AS published_at,
       CASE WHEN contains(request_url, 'orvelsport') THEN 'Orvel Sport'
            WHEN contains(request_url, 'tessarysports') THEN 'Tessary Sports' ELSE 'Unknown' END AS source_name
FROM rss_entries JOIN instants ON written = pub_date
WHERE link <> '' AND instant >= TIMESTAMPTZ '2026-08-15 00:00:00+00'
