-- uses: current_matches, team_results
WITH stored AS (
    SELECT league, 'raw_matches' AS detail FROM raw_matches
    UNION ALL SELECT league, 'raw_news_articles' FROM raw_news_articles
    UNION ALL SELECT league, 'historical_matches' FROM historical_matches
    UNION ALL SELECT league, 'sentiment_scores' FROM sentiment_scores
), leagues AS (
    SELECT DISTINCT league FROM stored
), counted(league, measure, detail, n) AS (
    SELECT league, 'rows', unnest(['raw_matches', 'raw_news_articles', 'historical_matches', 'sentiment_scores']), 0
    FROM leagues
    UNION ALL
    SELECT league, unnest(['live_in_history', 'other_season_in_live', 'live_teams', 'week1_matches', 'week1_finished',
                           'week1_fact_teams']), '', 0
    FROM leagues
    UNION ALL SELECT league, 'rows', detail, 1 FROM stored
    UNION ALL SELECT league, 'history_season', season::VARCHAR, 1 FROM historical_matches
    UNION ALL SELECT league, 'live_in_history', '', 1 FROM historical_matches WHERE season = 2026
    UNION ALL SELECT league, 'other_season_in_live', '', 1 FROM current_matches WHERE season <> 2026
    UNION ALL SELECT league, 'week1_matches', '', 1 FROM current_matches WHERE matchday = 1
    UNION ALL SELECT league, 'week1_finished', '', 1 FROM current_matches WHERE matchday = 1 AND status = 'FINISHED'
    UNION ALL
    SELECT league, 'live_teams', '', list_unique(list(home_team_name) || list(away_team_name)) FROM current_matches
    GROUP BY league
    UNION ALL
    SELECT league, 'week1_fact_teams', '', count(DISTINCT team_name) FROM team_results WHERE matchweek_number = 1
    GROUP BY league
)
SELECT league, measure, detail, sum(n)::BIGINT AS n FROM counted GROUP BY ALL
