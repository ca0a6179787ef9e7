-- The usable records of each result file, for files without line breaks inside quotes.
WITH lines AS (
    SELECT file_path, league, season, generate_subscripts(texts, 1) AS number, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS texts FROM result_files)
), split AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1), lambda cell:
        trim(CASE WHEN trim(cell) LIKE '"%"' THEN replace(trim(cell)[2:-2], '""', '"') ELSE cell END)) AS cells
    FROM lines
), named AS (
    SELECT *, list_transform(['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG'],
                             lambda name: cells[list_position(header, name)]) AS field
    FROM split JOIN (SELECT league, file_path, cells AS header FROM split WHERE number = 1) USING (league, file_path)
), typed AS (
    SELECT *, try_strptime(field[1], ['%d/%m/%y', '%d/%m/%Y']) AT TIME ZONE 'UTC' AS utc_date,
           field[4]::BIGINT AS score_home, field[5]::BIGINT AS score_away
    FROM named
    WHERE field[1] SIMILAR TO '\d\d?/\d\d?/(\d\d){1,2}' AND field[2] <> '' AND field[3] <> ''
      AND field[4] SIMILAR TO '[+-]?\d+' AND field[5] SIMILAR TO '[+-]?\d+'
)
SELECT league, season,
       season * 1000 + row_number() OVER (PARTITION BY league, season ORDER BY utc_date, file_path, number) AS id,
       season || '-' || (season + 1) AS season_label, utc_date, field[2] AS home_team_name, field[3] AS away_team_name,
       score_home, score_away,
       CASE sign(score_home - score_away) WHEN 1 THEN 'HOME_TEAM' WHEN 0 THEN 'DRAW' ELSE 'AWAY_TEAM' END AS score_winner
FROM typed
WHERE utc_date IS NOT NULL
