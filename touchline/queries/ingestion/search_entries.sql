-- Every entry of the result list in each readable search payload.
SELECT payload_id, league, run_at, kind, team_query, unnest(entries) AS entry,
       (generate_subscripts(entries, 1) - 1)::INT AS position
FROM (
    SELECT *, CASE kind WHEN 'fulltext' THEN json_extract(document, '$.response.results[*]')
                        WHEN 'headline' THEN json_extract(document, '$.articles[*]') END AS entries
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM news_feed)
)
