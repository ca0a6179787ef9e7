-- uses: alias_mentions, mention_fixtures
SELECT league, article_url, team_name, len(nexts) AS teams_mentioned,
       len(nexts) = 2 AND coalesce(nexts[1] = nexts[2] OR previouses[1] = previouses[2], false) AS is_head_to_head,
       CASE WHEN teams_mentioned >= 3 THEN 0 WHEN place = 1 THEN 1 WHEN is_head_to_head THEN -1 ELSE 0 END AS polarity,
       next_fixture_id, next_matchweek, next_kickoff
FROM (
    SELECT *, list(next_fixture_id) OVER article AS nexts, list(previous_fixture_id) OVER article AS previouses,
           row_number() OVER (article ORDER BY first_pos, team_name) AS place
    FROM alias_mentions JOIN mention_fixtures USING (league, article_url, team_name)
    WINDOW article AS (PARTITION BY league, article_url)
)
