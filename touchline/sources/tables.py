"""Schemas and keys of the tables shared between jobs.

Every table has a `league` column; names, IDs and URLs identify a record only within its league.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    `schema` is a DDL column list whose types must not contain spaces. Columns missing from the stored
    files are read as null. Tables that are always fully rebuilt may omit the schema. An upsert replaces all
    rows that share a `key` with an incoming row, so a key can identify a single row or a group of rows.

    A large table that is updated by key should be `bucketed` on that key, so that neither reads after upserts nor
    key lookups shuffle its rows. Other tables can be `partitioned_by` columns that readers filter on, provided
    those columns have low cardinality and contain no empty strings.
    """

    layer: str
    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    bucketed: bool = False
    partitioned_by: tuple[str, ...] = ()

    def __post_init__(self):
        if self.bucketed and (self.partitioned_by or not self.key):
            raise ValueError(
                f"the bucketed table {self.name} must have a key and no partitions"
            )

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each declared column."""
        return dict(field.split() for field in re.split(r",\s", self.schema))

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return list(self.types)


MATCH_FEED = Table(
    "landing",
    "match_feed",
    "payload_id bigint, league string, season bigint, matchday bigint, fetched_at timestamp, body string",
)
NEWS_FEED = Table(
    "landing",
    "news_feed",
    """payload_id bigint, league string, run_at timestamp, kind string, team_query string,
    request_url string, body string""",
)
RESULT_FILES = Table(
    "landing",
    "result_files",
    "file_path string, league string, season bigint, body string",
)

TEAM_NAME_LOOKUP = Table(
    "lookups",
    "team_name_lookup",
    """api_name string, league string, news_name string, canonical_name string, csv_name string,
    search_order int""",
)
TEAM_ALIASES = Table(
    "lookups", "team_aliases", "alias string, league string, canonical_name string"
)
LABELLED_HEADLINES = Table(
    "lookups",
    "labelled_headlines",
    "article_url string, league string, team_name string, text string, label string",
)

RAW_MATCHES = Table(
    "bronze",
    "raw_matches",
    """id bigint, league string, season bigint, matchday bigint, status string, stage string,
    utc_date timestamp,
    home_team_id bigint, home_team_name string, home_team_short string, home_team_tla string,
    home_team_crest string,
    away_team_id bigint, away_team_name string, away_team_short string, away_team_tla string,
    away_team_crest string,
    score_winner string, score_home bigint, score_away bigint, score_home_ht bigint, score_away_ht bigint,
    last_updated string, ingested_at timestamp""",
    key=("league", "id"),
    bucketed=True,
)
RAW_NEWS_ARTICLES = Table(
    "bronze",
    "raw_news_articles",
    """url string, league string, title string, description string, content string, source_name string,
    source_id string, author string, published_at string, url_to_image string, team_query string,
    url_hash string, ingested_at timestamp""",
    key=("league", "url"),
    bucketed=True,
)
HISTORICAL_MATCHES = Table(
    "training",
    "historical_matches",
    """id bigint, league string, season bigint, season_label string, matchday bigint, status string,
    utc_date timestamp, home_team_id bigint, home_team_name string, home_team_short string,
    away_team_id bigint, away_team_name string, away_team_short string,
    score_home bigint, score_away bigint, score_winner string, ingested_at timestamp""",
    key=("league", "id"),
    bucketed=True,
)
# An article is scored once but may be edited later, so each score is stored with the text it was computed from.
SENTIMENT_SCORES = Table(
    "silver",
    "sentiment_scores",
    """article_url string, league string, sentiment_label string, sentiment_score double,
    model_name string, scored_at timestamp, scoring_text string""",
    key=("league", "article_url"),
    bucketed=True,
)
SCORE_UPDATES = Table("landing", "score_updates", SENTIMENT_SCORES.schema)
FIXTURE_PREDICTIONS = Table(
    "gold",
    "fixture_predictions",
    """league string, match_id bigint, model_version string, season int, matchday int, utc_date timestamp,
    home_team_name string, away_team_name string, p_home double, p_draw double, p_away double,
    predicted_at timestamp""",
    key=("league", "match_id", "model_version"),
    bucketed=True,
)

_TITLE_FORECAST_SCHEMA = """league string, team_name string, season int, matchweek int, model_version string,
    total_simulations int, simulations_won int, win_probability double, top4_probability double,
    relegation_probability double, avg_final_points double, avg_final_rank double,
    points_p10 double, points_p90 double, scored_at timestamp"""

TITLE_FORECAST_RUNS = Table("gold", "title_forecast_runs", _TITLE_FORECAST_SCHEMA)
LATEST_TITLE_FORECAST = Table("gold", "latest_title_forecast", _TITLE_FORECAST_SCHEMA)
TITLE_FORECAST_HISTORY = Table(
    "gold",
    "title_forecast_history",
    _TITLE_FORECAST_SCHEMA,
    key=("league", "season", "matchweek", "model_version"),
    partitioned_by=("model_version", "season"),
)
