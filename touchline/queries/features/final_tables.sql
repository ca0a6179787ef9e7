-- uses: team_form
SELECT *, position = 1 AS is_champion
FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY points DESC, gd DESC, team)::INT AS position
    FROM (
        SELECT league, season, team, count(*) AS played, sum(points)::BIGINT AS points, sum(gd)::BIGINT AS gd
        FROM team_form GROUP BY ALL
    )
)
