-- uses: settled_forecasts
SELECT *, sum(n * abs(mean_predicted - observed_rate)) OVER model / sum(n) OVER model AS calibration_error
FROM (
    SELECT model_version, 'HDA'[code + 1] AS outcome, bin, bin / 8 AS bin_low, (bin + 1) / 8 AS bin_high, count(*) AS n,
           avg(p) AS mean_predicted, avg((code = happened)::INT) AS observed_rate
    FROM (
        SELECT *, len(list_filter(range(1, 8), lambda edge: edge / 8 <= p))::INT AS bin
        FROM (
            SELECT model_version, outcome AS happened, unnest([0, 1, 2]) AS code, unnest([p_home, p_draw, p_away]) AS p
            FROM settled_forecasts
        )
    )
    GROUP BY model_version, code, bin
)
WINDOW model AS (PARTITION BY model_version)
