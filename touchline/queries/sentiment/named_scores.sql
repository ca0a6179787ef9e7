-- The stored scores with their labels in one spelling.
SELECT *, CASE
    WHEN sentiment_label = 'LABEL_0' THEN 'NEGATIVE'
    WHEN sentiment_label = 'LABEL_1' THEN CASE WHEN model_name LIKE 'tone3%' THEN 'NEUTRAL' ELSE 'POSITIVE' END
    WHEN sentiment_label = 'LABEL_2' AND model_name LIKE 'tone3%' THEN 'POSITIVE'
    ELSE upper(sentiment_label) END AS tone
FROM sentiment_scores
