-- Every entry of the match list in each readable payload.
SELECT payload_id, league, season, fetched_at, unnest(entries) AS entry,
       (generate_subscripts(entries, 1) - 1)::INT AS position
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.matches[*]') AS entries FROM match_feed)
