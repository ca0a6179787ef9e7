"""Attribute articles to teams, link them to upcoming fixtures, and assign sentiment polarity."""

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.functions.text import contains_phrase, headline_text
from touchline.operators.relational import LeagueSalts

# Sentinel `first_pos` for the queried team when an article mentions no team.
FALLBACK_POSITION = 100_000

TEAM_WEEK = ("league", "team_name", "matchweek_number")

IN_GAP_CONDITION = """published_at IS NOT NULL
    AND (previous_kickoff IS NULL OR previous_kickoff < published_at)
    AND (next_kickoff IS NULL OR published_at <= next_kickoff)"""
IS_COUNTED = "polarity <> 0 AND next_matchweek IS NOT NULL"


def mentions(articles: DataFrame, aliases: DataFrame, salts: LeagueSalts) -> DataFrame:
    """Return one row per article and team whose alias appears as a whole word in the headline.

    `first_pos` is the first occurrence of any of the team's matching aliases, even inside a longer
    word. Articles that mention no team fall back to the queried team.

    Each league's aliases are collected into one array, bounded by the roster size, and matched
    within the article's row. This requires only a single join on league and salt.
    """
    league_aliases = aliases.filter("alias <> ''").groupBy("league")
    league_aliases = league_aliases.agg(
        *exprs(
            "collect_set(struct(canonical_name, lower(alias) AS alias)) AS candidates"
        )
    )
    headlines = articles.selectExpr(
        "league",
        "article_url",
        "published_at",
        "team_name",
        f"lower({headline_text()}) AS text",
    )
    joined = salts.spread(headlines, "article_url").join(
        salts.copy(league_aliases), ["league", "salt"], "left"
    )
    matched_aliases_sql = (
        f"filter(candidates, c -> {contains_phrase('text', 'c.alias')})"
    )
    hit_sql = "struct(c.canonical_name AS team_name, instr(text, c.alias) AS first_pos, false AS is_fallback)"
    fallback_sql = (
        f"struct(team_name, {FALLBACK_POSITION} AS first_pos, true AS is_fallback)"
    )
    first_hit_per_team_sql = (
        "filter(hits, (hit, at) -> at = 0 OR hit.team_name <> hits[at - 1].team_name)"
    )
    return joined.selectExpr(
        "*", f"sort_array(transform({matched_aliases_sql}, c -> {hit_sql})) AS hits"
    ).selectExpr(
        "league",
        "article_url",
        f"inline(IF(size(hits) > 0, {first_hit_per_team_sql}, array({fallback_sql})))",
        "published_at",
    )


def build_fixture_gaps(fixtures: DataFrame) -> DataFrame:
    """Return the intervals between each team's consecutive kickoffs, with the previous and next fixture.

    The intervals before the first and after the last kickoff have one null bound. Fixtures with
    the same kickoff are deduplicated by keeping the lowest id.
    """
    team_fixtures = fixtures.selectExpr(
        "*", "explode(array(home_team, away_team)) AS team_name"
    )
    boundaries = team_fixtures.filter("team_name IS NOT NULL").selectExpr(
        "league", "team_name", "inline(array(struct(match_date, id, matchday), NULL))"
    )
    kickoffs = boundaries.groupBy("league", "team_name", "match_date").agg(
        *exprs("min(id) AS id", "min_by(matchday, id) AS matchday")
    )
    kickoff_window = "(PARTITION BY league, team_name ORDER BY match_date NULLS LAST)"
    return kickoffs.selectExpr(
        "league",
        "team_name",
        "id AS next_fixture_id",
        "matchday AS next_matchweek",
        "match_date AS next_kickoff",
        f"lag(id) OVER {kickoff_window} AS previous_fixture_id",
        f"lag(match_date) OVER {kickoff_window} AS previous_kickoff",
    )


def with_nearest_fixtures(
    team_mentions: DataFrame, fixtures: DataFrame, salts: LeagueSalts
) -> DataFrame:
    """Add the team's next fixture (at or after publication) and its previous fixture.

    Both as-of joins are done as one range join against `build_fixture_gaps`. Mentions are never sorted
    by team and time, and the join is salted, so a heavily covered team does not skew a single task.
    """
    return join_fixture_gaps(team_mentions, build_fixture_gaps(fixtures), salts)


def join_fixture_gaps(
    team_mentions: DataFrame, gaps: DataFrame, salts: LeagueSalts
) -> DataFrame:
    """Add the same columns as `with_nearest_fixtures`, using precomputed `build_fixture_gaps` output."""
    join_keys = ("league", "team_name", "salt")
    gaps = salts.copy(gaps).withColumnsRenamed(
        {name: f"gap_{name}" for name in join_keys}
    )
    join_condition = " AND ".join(
        [*(f"{name} = gap_{name}" for name in join_keys), IN_GAP_CONDITION]
    )
    joined = salts.spread(team_mentions, "article_url").join(
        gaps, exprs(join_condition), "left"
    )
    return joined.drop(
        "previous_kickoff", "salt", *(f"gap_{name}" for name in join_keys)
    )


def assign_polarity(
    mentions_with_fixtures: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Assign the sign of an article's tone for each mentioned team, retaining `passthrough_columns`.

    The first team mentioned is the subject and gets +1. A second team gets -1 if the two share their
    next or previous fixture, and 0 otherwise. If three or more teams are mentioned, all get 0.
    """
    article_window = "(PARTITION BY league, article_url)"

    def same_fixture_sql(column: str) -> str:
        return f"count({column}) OVER {article_window} = 2 AND min({column}) OVER {article_window} = max({column}) OVER {article_window}"

    enriched = mentions_with_fixtures.selectExpr(
        "*",
        f"count(*) OVER {article_window} AS teams_mentioned",
        f"min(struct(first_pos, team_name)) OVER {article_window} AS subject",
        f"({same_fixture_sql('next_fixture_id')}) OR ({same_fixture_sql('previous_fixture_id')}) AS share_a_fixture",
    )
    return enriched.selectExpr(
        "league",
        "article_url",
        "team_name",
        "teams_mentioned",
        "teams_mentioned = 2 AND share_a_fixture AS is_head_to_head",
        """CASE
            WHEN teams_mentioned > 2 THEN 0
            WHEN team_name = subject.team_name THEN 1
            WHEN share_a_fixture THEN -1
            ELSE 0
        END AS polarity""",
        "next_fixture_id",
        "next_matchweek",
        "next_kickoff",
        *passthrough_columns,
    )


def filter_counted_mentions(polarities: DataFrame) -> DataFrame:
    """Return the mentions that count towards a team's next matchweek once their article is scored."""
    counted_mentions = polarities.filter(IS_COUNTED)
    return counted_mentions.selectExpr(
        "league",
        "article_url",
        "team_name",
        "next_matchweek AS matchweek_number",
        "polarity",
    )


def compute_tones(scores: DataFrame) -> DataFrame:
    """Compute the `tone` of each scored article, from -1 to 1."""
    return scores.selectExpr(
        "league",
        "article_url",
        """CASE sentiment_label
            WHEN 'POSITIVE' THEN sentiment_score WHEN 'NEGATIVE' THEN -sentiment_score ELSE 0
        END AS tone""",
    )


def with_signed_sentiment(counted_mentions: DataFrame, scores: DataFrame) -> DataFrame:
    """Add `sentiment` (polarity times tone) to `filter_counted_mentions` output, dropping unscored articles."""
    scored_mentions = counted_mentions.join(
        compute_tones(scores), ["league", "article_url"]
    )
    return scored_mentions.selectExpr("* EXCEPT (tone)", "polarity * tone AS sentiment")


def team_week_sentiment(signed_mentions: DataFrame) -> DataFrame:
    """Aggregate `with_signed_sentiment` output to mean sentiment and article count per team and matchweek."""
    return signed_mentions.groupBy(*TEAM_WEEK).agg(
        *exprs("avg(sentiment) AS avg_sentiment_score", "count(*) AS article_count")
    )
