-- uses: current_matches
SELECT league, matchday AS matchweek_number, matchday AS matchweek_key, min(utc_date) AS start_date,
       max(utc_date) AS end_date, count(*) AS total_matches, count(*) FILTER (status = 'FINISHED') AS matches_played,
       total_matches = matches_played AS is_complete
FROM current_matches
WHERE matchday IS NOT NULL
GROUP BY league, matchday
