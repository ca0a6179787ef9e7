-- uses: title_board, fact_team_sentiment
WITH amounts AS (
    SELECT league, 'title' AS measure, matchweek::BIGINT AS matchweek, team_name, coalesce(win_probability, 0) AS amount
    FROM title_board
    UNION
    SELECT league, 'coverage', matchweek_number, team_name, article_count FROM fact_team_sentiment WHERE article_count > 0
), folded AS (
    SELECT a.league, measure, a.matchweek, b.team_name, board_rank, count(*) AS teams, sum(amount) AS amount
    FROM amounts a LEFT JOIN title_board b ON b.league = a.league AND b.team_name = a.team_name AND board_rank <= 5
    GROUP BY ALL
)
SELECT league, measure, matchweek,
       row_number() OVER (PARTITION BY league, measure, matchweek
           ORDER BY team_name IS NULL, CASE measure WHEN 'title' THEN board_rank END, amount DESC, team_name)::INT AS slot,
       team_name, teams, amount
FROM folded
