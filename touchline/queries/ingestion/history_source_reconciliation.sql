-- uses: history_feed_load, results_csv_scan
WITH provider AS (
    SELECT league, csv_name, min(api_name) AS api_name FROM team_name_lookup GROUP BY ALL
), sides AS (
    SELECT league, season, home_team_name, away_team_name, score_home, score_away, false AS is_file
    FROM history_feed_load
    UNION ALL
    SELECT f.league, season, coalesce(home.api_name, home_team_name), coalesce(away.api_name, away_team_name),
           score_home, score_away, true
    FROM results_csv_scan AS f
    LEFT JOIN provider AS home ON home.league = f.league AND home.csv_name = home_team_name
    LEFT JOIN provider AS away ON away.league = f.league AND away.csv_name = away_team_name
), scores AS (
    SELECT *, score_home || ':' || score_away AS score, count(*) AS n
    FROM (SELECT * FROM sides QUALIFY count(DISTINCT is_file) OVER (PARTITION BY league, season) = 2)
    WHERE home_team_name IS NOT NULL AND away_team_name IS NOT NULL
    GROUP BY ALL
)
SELECT league, season, home_team_name, away_team_name,
       coalesce(sum(n) FILTER (NOT is_file), 0)::BIGINT AS history_rows,
       coalesce(sum(n) FILTER (is_file), 0)::BIGINT AS file_rows,
       coalesce(string_agg(score, ',' ORDER BY score_home, score_away) FILTER (NOT is_file), '') AS history_scores,
       coalesce(string_agg(score, ',' ORDER BY score_home, score_away) FILTER (is_file), '') AS file_scores,
       CASE WHEN file_rows = 0 THEN 'only_history' WHEN history_rows = 0 THEN 'only_file'
            WHEN history_scores = file_scores THEN 'agree' ELSE 'differ' END AS status
FROM scores
GROUP BY league, season, home_team_name, away_team_name
