SELECT league, count(*) AS n, avg((score_home > score_away)::INT) AS p_home, avg((score_home = score_away)::INT) AS p_draw,
       avg((score_home < score_away)::INT) AS p_away
FROM historical_matches
WHERE score_home IS NOT NULL AND score_away IS NOT NULL
GROUP BY league
