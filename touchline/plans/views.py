"""Definitions of the derived tables in terms of the stored tables.

Each view is a lazy DataFrame, built on first access and then cached. Assigning to a view (for
example, a persisted copy) overrides it for every dependent view built afterwards.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from touchline.models import elo
from touchline.models.fit_store import NO_OP_STORE, FitStore
from touchline.operators import attribution, cleaning, form, history, marts, names
from touchline.operators.relational import LeagueSalts, distinct_leagues, where_given
from touchline.seasons import LIVE_SEASON, Season
from touchline.session import run_concurrently, materialize
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse


class _BaseViews:
    def keep(self, *view_names: str) -> None:
        """Materialize the named views concurrently so that repeated reads do not recompute them."""
        dfs = [getattr(self, name) for name in view_names]
        materialized_dfs = run_concurrently(
            dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
        )
        vars(self).update(zip(view_names, materialized_dfs))


class LiveViews(_BaseViews):
    """Views of the live season: cleaned tables, attribution, the star schema and forecast inputs.

    If `league` is set, every read is filtered to that league.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        season: Season = LIVE_SEASON,
        league: str | None = None,
    ):
        self.warehouse = warehouse
        self.season = season
        self.league = league

    def _read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        return where_given(self.warehouse.read(table, missing_ok), league=self.league)

    @cached_property
    def raw_matches(self) -> DataFrame:
        return self._read(tables.RAW_MATCHES)

    @cached_property
    def raw_articles(self) -> DataFrame:
        return self._read(tables.RAW_NEWS_ARTICLES)

    @cached_property
    def history(self) -> DataFrame:
        return self._read(tables.HISTORICAL_MATCHES, missing_ok=True)

    @cached_property
    def lookup(self) -> DataFrame:
        return self._read(tables.TEAM_NAME_LOOKUP)

    @cached_property
    def aliases(self) -> DataFrame:
        return self._read(tables.TEAM_ALIASES)

    @cached_property
    def scores(self) -> DataFrame:
        return self._read(tables.SENTIMENT_SCORES, missing_ok=True)

    @cached_property
    def predictions(self) -> DataFrame:
        return self._read(tables.FIXTURE_PREDICTIONS, missing_ok=True)

    @cached_property
    def forecast_runs(self) -> DataFrame:
        if self.warehouse.exists(tables.TITLE_FORECAST_HISTORY):
            return self._read(tables.TITLE_FORECAST_HISTORY)
        return self._read(tables.TITLE_FORECAST_RUNS, missing_ok=True)

    @cached_property
    def leagues(self) -> DataFrame:
        return distinct_leagues(self.raw_matches, self.raw_articles)

    @cached_property
    def spellings(self) -> DataFrame:
        return names.spellings(self.lookup)

    @cached_property
    def current_matches(self) -> DataFrame:
        return cleaning.current_matches(self.raw_matches)

    @cached_property
    def silver_fixtures(self) -> DataFrame:
        return cleaning.clean_fixtures(self.raw_matches, self.spellings)

    @cached_property
    def silver_matches(self) -> DataFrame:
        return cleaning.get_finished_matches(self.raw_matches, self.spellings)

    @cached_property
    def article_salts(self) -> LeagueSalts:
        return LeagueSalts(self.raw_articles)

    @cached_property
    def silver_news_articles(self) -> DataFrame:
        return cleaning.clean_articles(
            self.raw_articles, self.spellings, self.article_salts
        )

    @cached_property
    def mentions(self) -> DataFrame:
        return attribution.mentions(
            self.silver_news_articles, self.aliases, self.article_salts
        )

    @cached_property
    def placed_mentions(self) -> DataFrame:
        return attribution.with_nearest_fixtures(
            self.mentions, self.silver_fixtures, self.article_salts
        )

    @cached_property
    def article_polarity(self) -> DataFrame:
        return attribution.assign_polarity(self.placed_mentions)

    @cached_property
    def team_week_sentiment(self) -> DataFrame:
        counted_mentions = attribution.filter_counted_mentions(self.article_polarity)
        return attribution.team_week_sentiment(
            attribution.with_signed_sentiment(counted_mentions, self.scores)
        )

    @cached_property
    def dim_team(self) -> DataFrame:
        return marts.build_team_dimension(self.raw_matches, self.spellings)

    @cached_property
    def dim_matchweek(self) -> DataFrame:
        return marts.build_matchweek_dimension(self.raw_matches)

    @cached_property
    def results(self) -> DataFrame:
        return marts.build_team_results(self.silver_matches)

    @cached_property
    def press_results(self) -> DataFrame:
        return marts.with_sentiment(self.results, self.team_week_sentiment)

    @cached_property
    def fact_team_sentiment(self) -> DataFrame:
        return marts.build_sentiment_fact(
            self.press_results, self.dim_team, self.dim_matchweek
        )

    @cached_property
    def standings(self) -> DataFrame:
        return marts.standings(self.results)

    @cached_property
    def remaining(self) -> DataFrame:
        return cleaning.get_remaining_fixtures(
            self.raw_matches, self.spellings, self.season.year
        )

    @cached_property
    def played(self) -> DataFrame:
        return cleaning.combine_played_matches(
            self.history, self.raw_matches, self.spellings
        )

    @cached_property
    def margins(self) -> DataFrame:
        margin_counts = history.count_margins(self.played, ["league"])
        return history.compute_margin_distribution(
            margin_counts, distinct_leagues(self.raw_matches, self.history)
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return elo.compute_current_ratings(self.played)

    @cached_property
    def live_features(self) -> DataFrame:
        return form.live_features(self.results, self.ratings)

    @cached_property
    def club_state(self) -> DataFrame:
        return form.get_latest_team_state(self.live_features)

    @cached_property
    def described_fixtures(self) -> DataFrame:
        return form.with_side_features(self.remaining, self.club_state)


class HistoryViews(_BaseViews):
    """Views of past seasons for model training and evaluation. `fits` stores the models fitted on them."""

    def __init__(self, historical_matches: DataFrame, fits: FitStore = NO_OP_STORE):
        self.history = historical_matches
        self.fits = fits

    @cached_property
    def matches(self) -> DataFrame:
        return cleaning.filter_valid_history(self.history)

    @cached_property
    def rated_matches(self) -> DataFrame:
        return elo.with_elo_ratings(self.matches)

    @cached_property
    def training_frame(self) -> DataFrame:
        return form.training_frame(self.rated_matches, self.history.count())

    @cached_property
    def pairs(self) -> DataFrame:
        return form.build_match_pairs(self.training_frame)
