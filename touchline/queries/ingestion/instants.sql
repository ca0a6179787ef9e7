-- uses: match_entries, search_entries, rss_entries
-- The instant behind every date text that occurs in the articles or the feeds.
SELECT written, make_timestamptz(epoch_us(try_strptime(
           clock.day || ' ' || coalesce(nullif(clock.minutes, ''), '00:00') || coalesce(nullif(clock.seconds, ''), ':00'),
           ['%Y-%m-%d %H:%M:%S', '%d %b %Y %H:%M:%S']))
       + rpad(clock.fraction[2:], 6, '0')::BIGINT
       - 60000000::BIGINT * CASE
           WHEN clock.zone[1] IN ('+', '-') THEN (clock.zone[1] || '1')::INT * (60 * clock.zone[2:3]::INT + clock.zone[-2:]::INT)
           WHEN clock.zone = 'EDT' THEN -240
           WHEN clock.zone IN ('EST', 'CDT') THEN -300
           WHEN clock.zone IN ('CST', 'MDT') THEN -360
           WHEN clock.zone IN ('MST', 'PDT') THEN -420
           WHEN clock.zone = 'PST' THEN -480
           ELSE 0 END) AS instant
FROM (
    SELECT written, CASE WHEN iso.day <> '' THEN iso ELSE rfc END AS clock
    FROM (
        SELECT written,
               regexp_replace(regexp_replace(written, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'),
                              '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z$', '\1-\2-\3T\4:\5:\6') AS tidy,
               regexp_extract(tidy, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?:(:\d\d)(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?$',
                              ['day', 'minutes', 'seconds', 'fraction', 'zone']) AS iso,
               regexp_extract(tidy, '^(?:[A-Za-z]+, *)?(\d\d? [A-Za-z]{3} \d{4}) +(\d\d:\d\d)(:\d\d)?()(?: +([+-]\d{4}|[A-Za-z]+))?$',
                              ['day', 'minutes', 'seconds', 'fraction', 'zone']) AS rfc
        FROM (
            SELECT published_at AS written FROM raw_news_articles
            UNION SELECT entry ->> 'utcDate' FROM match_entries
            UNION SELECT entry ->> 'webPublicationDate' FROM search_entries
            UNION SELECT entry ->> 'seendate' FROM search_entries
            UNION SELECT pub_date FROM rss_entries
        )
    )
)
