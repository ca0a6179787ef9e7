-- uses: fixture_board
SELECT league, model_version, matchday, count(*) AS fixtures, avg(p_home) AS mean_home, avg(p_draw) AS mean_draw,
       avg(p_away) AS mean_away, sum(p_home) AS expected_home_wins,
       first(match_id ORDER BY top DESC, board_order) AS surest_match_id,
       first(CASE top WHEN p_home THEN 'home' WHEN p_draw THEN 'draw' ELSE 'away' END ORDER BY top DESC, board_order)
           AS surest_pick,
       max(top) AS surest_probability
FROM (SELECT *, greatest(p_home, p_draw, p_away) AS top FROM fixture_board)
GROUP BY ALL
