-- uses: settled_forecasts
SELECT league, match_id, model_version, matchday, outcome, 0 - ln(least(greatest(p[outcome + 1], 1e-15), 1)) AS log_loss,
       (e[1] ** 2 + (e[1] + e[2]) ** 2) / 2 AS rps, list_dot_product(e, e) AS brier,
       list_position(p, list_max(p)) = outcome + 1 AS is_hit
FROM (
    SELECT *, [p_home, p_draw, p_away] AS p, list_transform(p, lambda q, i: q - (i = outcome + 1)::INT) AS e
    FROM settled_forecasts
)
