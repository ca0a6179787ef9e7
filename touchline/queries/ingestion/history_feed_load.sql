-- uses: match_feed_flatten
SELECT id, league, season, season_label, matchday, status, utc_date, home_team_id, home_team_name, home_team_short,
       away_team_id, away_team_name, away_team_short, score_home, score_away, score_winner, ingested_at
FROM (
    SELECT * FROM historical_matches
    UNION ALL BY NAME
    SELECT *, season || '-' || (season + 1) AS season_label
    FROM match_feed_flatten WHERE season BETWEEN 2015 AND 2025 AND status = 'FINISHED'
)
QUALIFY row_number() OVER (
    PARTITION BY league, id ORDER BY payload_id IS NULL, ingested_at DESC, payload_id DESC, position DESC) = 1
