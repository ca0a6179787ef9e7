-- uses: named_matches
SELECT league, id, matchday, status, utc_date AS match_date, home_team, away_team, season
FROM named_matches
WHERE matchday IS NOT NULL AND utc_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league, id ORDER BY ingested_at DESC) = 1
