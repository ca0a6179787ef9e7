-- uses: settled_forecasts, outcome_prior
SELECT league, model_version, scope, matchweek, count(*) AS n, avg(0 - ln(least(greatest(p[outcome + 1], 1e-15), 1))) AS log_loss,
       avg(e[1] ** 2 + (e[1] + e[2]) ** 2) / 2 AS rps, avg(list_dot_product(e, e)) AS brier,
       avg((list_position(p, list_max(p)) = outcome + 1)::INT) AS accuracy
FROM (
    SELECT *, list_transform(p, lambda q, i: q - (i = outcome + 1)::INT) AS e
    FROM (
        SELECT league, model_version, 'overall' AS scope, 0 AS matchweek, outcome, [p_home, p_draw, p_away] AS p
        FROM settled_forecasts
        UNION ALL
        SELECT league, model_version, 'matchweek', matchday, outcome, [p_home, p_draw, p_away]
        FROM settled_forecasts WHERE matchday IS NOT NULL
        UNION ALL
        SELECT league, model_version, 'baseline', 0, outcome, [o.p_home, o.p_draw, o.p_away]
        FROM settled_forecasts JOIN outcome_prior o USING (league)
    )
)
GROUP BY ALL
