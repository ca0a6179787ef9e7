-- uses: played_matches
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY season, matchday, id, origin) AS step,
           CASE WHEN season = min(season) OVER (PARTITION BY league) THEN 1500 ELSE 1450 END::DOUBLE AS first_rating
    FROM played_matches
), replay(league, step, clubs, ratings, home_elo, away_elo, expected_home, gain) AS (
    SELECT DISTINCT league, 0::BIGINT, []::VARCHAR[], []::DOUBLE[], 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM numbered
    UNION ALL
    SELECT league, step, [home, away] || list_where(clubs, idle), [h + delta, a - delta] || list_where(ratings, idle), h, a, e, delta
    FROM (
        SELECT m.league, m.step, clubs, ratings, home_team AS home, away_team AS away,
               list_transform(clubs, lambda club: club NOT IN (home_team, away_team)) AS idle,
               coalesce(ratings[list_position(clubs, home)], first_rating) AS h,
               coalesce(ratings[list_position(clubs, away)], first_rating) AS a,
               1 / (1 + pow(10, (a - h - 90) / 400)) AS e,
               32 * ln(greatest(abs(score_home - score_away), 1) + 1) * ((1 + sign(score_home - score_away)) / 2 - e) AS delta
        FROM replay r JOIN numbered m ON m.league = r.league AND m.step = r.step + 1
    )
)
SELECT league, team_name, arg_max(rating, step) AS elo_rating, count(*) AS matches, min(season) AS first_season,
       max(season) AS last_season
FROM (
    SELECT league, step, season, unnest([home_team, away_team]) AS team_name, unnest(ratings[1:2]) AS rating
    FROM replay JOIN numbered USING (league, step)
)
GROUP BY ALL
