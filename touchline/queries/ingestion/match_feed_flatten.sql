-- uses: match_entries, instants
SELECT payload_id, position, (entry ->> 'id')::BIGINT AS id, league, season,
       (entry ->> 'matchday')::BIGINT AS matchday, entry ->> 'status' AS status,
       coalesce(entry ->> 'stage', 'REGULAR_SEASON') AS stage, instant AS utc_date,
       (entry ->> '$.homeTeam.id')::BIGINT AS home_team_id, entry ->> '$.homeTeam.name' AS home_team_name,
       coalesce(entry ->> '$.homeTeam.shortName', '') AS home_team_short,
       coalesce(entry ->> '$.homeTeam.tla', '') AS home_team_tla,
       coalesce(entry ->> '$.homeTeam.crest', '') AS home_team_crest,
       (entry ->> '$.awayTeam.id')::BIGINT AS away_team_id, entry ->> '$.awayTeam.name' AS away_team_name,
       coalesce(entry ->> '$.awayTeam.shortName', '') AS away_team_short,
       coalesce(entry ->> '$.awayTeam.tla', '') AS away_team_tla,
       coalesce(entry ->> '$.awayTeam.crest', '') AS away_team_crest,
       entry ->> '$.score.winner' AS score_winner,
       (entry ->> '$.score.fullTime.home')::BIGINT AS score_home, (entry ->> '$.score.fullTime.away')::BIGINT AS score_away,
       (entry ->> '$.score.halfTime.home')::BIGINT AS score_home_ht,
       (entry ->> '$.score.halfTime.away')::BIGINT AS score_away_ht,
       entry ->> 'lastUpdated' AS last_updated, fetched_at AS ingested_at
FROM match_entries LEFT JOIN instants ON written = (entry ->> 'utcDate')
WHERE (entry ->> 'id') IS NOT NULL
