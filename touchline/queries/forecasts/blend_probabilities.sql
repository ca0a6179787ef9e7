SELECT league, match_id, sum(p_home) / sum(p_home + p_draw + p_away) AS p_home,
       sum(p_draw) / sum(p_home + p_draw + p_away) AS p_draw, sum(p_away) / sum(p_home + p_draw + p_away) AS p_away
FROM fixture_predictions p
WHERE model_version IN ('trees_v2', 'elo_v2', 'poisson_v2')
GROUP BY league, match_id
HAVING count(*) = 3 AND sum(p.p_home + p.p_draw + p.p_away) > 0
