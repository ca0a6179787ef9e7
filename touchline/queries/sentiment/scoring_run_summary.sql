-- uses: named_scores
SELECT league, scored_at, model_name, count(*) AS articles, count(*) FILTER (tone = 'NEGATIVE') AS negative,
       count(*) FILTER (tone = 'NEUTRAL') AS neutral, count(*) FILTER (tone = 'POSITIVE') AS positive,
       count(*) FILTER (tone NOT IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')) AS other_labels,
       avg(sentiment_score) AS avg_confidence
FROM named_scores
GROUP BY ALL
