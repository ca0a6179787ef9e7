-- uses: current_matches
WITH judged AS (
    SELECT m.*, coalesce(clubs, []) AS roster, count(*) OVER (PARTITION BY league, matchday) AS on_matchday
    FROM current_matches m
    LEFT JOIN (
        SELECT league, list(DISTINCT api_name) AS clubs FROM team_name_lookup WHERE search_order IS NOT NULL GROUP BY league
    ) USING (league)
), counts AS (
    SELECT league, count(*) - count(home_team_name) AS null_home_team_name,
           count(*) - count(away_team_name) AS null_away_team_name, count(*) - count(matchday) AS null_matchday,
           count(*) - count(utc_date) AS null_utc_date, count(*) - count(status) AS null_status,
           count(home_team_name) FILTER (NOT list_contains(roster, home_team_name)) AS unknown_home_team,
           count(away_team_name) FILTER (NOT list_contains(roster, away_team_name)) AS unknown_away_team,
           count(*) FILTER (status NOT IN ('SCHEDULED', 'TIMED', 'LIVE', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED',
                                           'SUSPENDED', 'CANCELLED', 'AWARDED')) AS bad_status,
           count(*) FILTER (matchday < 1 OR matchday > 2 * (len(roster) - 1)) AS matchday_range,
           count(*) FILTER (least(score_home, score_away) < 0) AS negative_score,
           count(DISTINCT [matchday]) FILTER (on_matchday <> len(roster) / 2) AS matchday_size, count(*) AS row_count
    FROM judged GROUP BY league
)
SELECT league, check_name, observed,
       CASE check_name WHEN 'row_count' THEN observed BETWEEN 10 AND 400 ELSE observed = 0 END AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (league)) INTO NAME check_name VALUE observed)
