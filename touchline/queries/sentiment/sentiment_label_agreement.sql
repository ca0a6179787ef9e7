-- uses: named_scores
WITH labels(label) AS (VALUES ('NEGATIVE'), ('NEUTRAL'), ('POSITIVE')),
compared AS (
    SELECT model_name, tone, upper(regexp_replace(label, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')) AS truth
    FROM labelled_headlines JOIN named_scores USING (league, article_url)
    WHERE text <> '' AND truth IN (FROM labels) AND tone IN (FROM labels)
), per_label AS (
    SELECT model_name, label, count(*) FILTER (truth = label) AS support,
           count(*) FILTER (truth = label AND tone = 'NEGATIVE') AS pred_negative,
           count(*) FILTER (truth = label AND tone = 'NEUTRAL') AS pred_neutral,
           count(*) FILTER (truth = label AND tone = 'POSITIVE') AS pred_positive,
           coalesce(avg((truth = tone)::INT) FILTER (tone = label), 0) AS "precision",
           coalesce(avg((truth = tone)::INT) FILTER (truth = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((truth = tone)::INT) AS accuracy
    FROM (SELECT *, unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS label FROM compared)
    GROUP BY model_name, label
)
SELECT *, avg(f1) OVER (PARTITION BY model_name) AS macro_f1 FROM per_label
