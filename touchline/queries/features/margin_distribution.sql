-- uses: played_matches
WITH seen AS (
    SELECT league, abs(score_home - score_away) AS margin, count(*) AS matches, false AS is_default
    FROM played_matches WHERE score_home <> score_away GROUP BY league, margin
), assumed AS (
    SELECT league, unnest([1, 2, 3]), unnest([3, 2, 1]), true
    FROM (SELECT league FROM raw_matches UNION SELECT league FROM historical_matches EXCEPT SELECT league FROM seen)
)
SELECT league, margin, matches, matches / sum(matches) OVER (PARTITION BY league) AS probability,
       sum(matches) OVER (PARTITION BY league ORDER BY margin) / sum(matches) OVER (PARTITION BY league) AS cumulative,
       is_default
FROM (FROM seen UNION ALL FROM assumed)
