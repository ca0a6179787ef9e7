-- uses: named_matches
SELECT league, team_name, row_number() OVER (PARTITION BY league ORDER BY team_name) AS team_key,
       team_id, short_name, tla, crest_url
FROM (
    SELECT *
    FROM (
        SELECT league, id, ingested_at, 0 AS side, home_team AS team_name, home_team_id AS team_id,
               home_team_short AS short_name, home_team_tla AS tla, home_team_crest AS crest_url
        FROM named_matches
        UNION ALL
        SELECT league, id, ingested_at, 1, away_team, away_team_id, away_team_short, away_team_tla, away_team_crest
        FROM named_matches
    )
    WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league, team_name ORDER BY ingested_at DESC, id DESC, side) = 1
)
