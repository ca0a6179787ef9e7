-- uses: title_history_publish, title_board
WITH weeks AS (
    SELECT league, season, matchweek, team_name, model_version, win_probability,
           row_number() OVER (PARTITION BY league, season, matchweek
               ORDER BY win_probability DESC NULLS LAST, team_name)::INT AS week_rank,
           dense_rank() OVER (PARTITION BY league ORDER BY season DESC, matchweek DESC) AS age
    FROM title_history_publish SEMI JOIN title_board USING (league, model_version)
)
SELECT * EXCLUDE (age),
       league IN (SELECT league FROM weeks WHERE age = 2) AND EXISTS (
           FROM weeks n
           WHERE n.league = w.league AND n.team_name = w.team_name AND n.age = 1 AND n.week_rank <= 6
             AND n.win_probability IS NOT NULL) AS is_favourite
FROM weeks w
