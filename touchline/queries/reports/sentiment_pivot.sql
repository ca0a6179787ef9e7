-- uses: fact_team_sentiment
SELECT league, team_name,
       row_number() OVER (PARTITION BY league ORDER BY round(mean_sentiment, 9) DESC NULLS LAST, team_name)::INT AS row_rank,
       mean_sentiment, COLUMNS('^mw_')
FROM (
    SELECT *, avg(cell) OVER (PARTITION BY league, team_name) AS mean_sentiment
    FROM (
        SELECT DISTINCT league, team_name, 'mw_' || matchweek_number AS week,
               CASE WHEN article_count >= 8 AND matchweek_number BETWEEN 1 AND 38 THEN avg_sentiment_score END AS cell
        FROM fact_team_sentiment
    )
) PIVOT (max(cell) FOR week IN (
    'mw_1', 'mw_2', 'mw_3', 'mw_4', 'mw_5', 'mw_6', 'mw_7', 'mw_8', 'mw_9', 'mw_10', 'mw_11', 'mw_12',
    'mw_13', 'mw_14', 'mw_15', 'mw_16', 'mw_17', 'mw_18', 'mw_19', 'mw_20', 'mw_21', 'mw_22', 'mw_23',
    'mw_24', 'mw_25', 'mw_26', 'mw_27', 'mw_28', 'mw_29', 'mw_30', 'mw_31', 'mw_32', 'mw_33', 'mw_34',
    'mw_35', 'mw_36', 'mw_37', 'mw_38'
))
