"""Streaming jobs that maintain standings and forecast accuracy from match updates.

Each job stores the latest version of every match. A correction can change any position in a league's
standings, so every league affected by a batch is recomputed from that state. Only the affected leagues are written,
and scans of large tables skip the row groups of other leagues.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.evaluation import accuracy
from touchline.operators import cleaning, marts
from touchline.operators.relational import semi_join_leagues, distinct_leagues
from touchline.plans.views import LiveViews
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import runner

FINISHED_MATCHES = Table(
    "state",
    "finished_matches",
    tables.RAW_MATCHES.schema,
    tables.RAW_MATCHES.key,
    bucketed=True,
)
MATCH_STATES = Table(
    "state",
    "match_states",
    "league string, id bigint, status string, score_home bigint, score_away bigint, ingested_at timestamp",
    key=("league", "id"),
    bucketed=True,
)
LIVE_STANDINGS = Table(
    "gold",
    "live_standings",
    """league string, team_name string, position int, played bigint, wins bigint, draws bigint, losses bigint,
    goals_for bigint, goals_against bigint, current_points bigint, current_gd bigint""",
    key=("league",),
)
LIVE_ACCURACY = Table(
    "gold",
    "live_accuracy",
    "league string, model_version string, n bigint, log_loss double, rps double, brier double, accuracy double",
    key=("league",),
)


def update_standings(warehouse: Warehouse, updates: DataFrame) -> None:
    """Update the stored standings from a batch of raw match rows."""
    finished_df = updates.filter(cleaning.IS_FINISHED)
    affected_leagues = distinct_leagues(finished_df)
    warehouse.merge_latest(FINISHED_MATCHES, cleaning.current_matches(finished_df))
    state_df = warehouse.read_for_leagues(FINISHED_MATCHES, affected_leagues)
    matches_df = cleaning.get_finished_matches(
        semi_join_leagues(state_df, affected_leagues), LiveViews(warehouse).spellings
    )
    standings_df = marts.standings(marts.build_team_results(matches_df))
    warehouse.upsert(
        LIVE_STANDINGS,
        standings_df.selectExpr(*LIVE_STANDINGS.columns),
        clear=affected_leagues,
    )


def update_accuracy(warehouse: Warehouse, updates: DataFrame) -> None:
    """Update the stored forecast accuracy metrics from a batch of raw match rows."""
    affected_leagues = distinct_leagues(updates)
    warehouse.merge_latest(MATCH_STATES, cleaning.current_matches(updates))
    state_df = semi_join_leagues(
        warehouse.read_for_leagues(MATCH_STATES, affected_leagues), affected_leagues
    )
    outcomes_df = accuracy.with_outcomes(
        warehouse.read_for_leagues(tables.FIXTURE_PREDICTIONS, affected_leagues),
        state_df,
    )
    warehouse.upsert(
        LIVE_ACCURACY, accuracy.overall_accuracy(outcomes_df), clear=affected_leagues
    )


def follow_standings(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `LIVE_STANDINGS` from a stream of raw match rows."""
    return runner.start(
        warehouse,
        "standings",
        updates,
        lambda batch: update_standings(warehouse, batch),
        every,
    )


def follow_accuracy(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `LIVE_ACCURACY` from a stream of raw match rows."""
    return runner.start(
        warehouse,
        "accuracy",
        updates,
        lambda batch: update_accuracy(warehouse, batch),
        every,
    )
