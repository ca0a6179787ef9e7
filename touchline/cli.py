"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from touchline.models.boosting import MAX_ROWS_IN_TASK
from touchline.models.sentiment import BatchScorer, Scorer, LexiconScorer
from touchline.plans import (
    build,
    checks,
    evaluation,
    forecasting,
    ingestion,
    landing,
    publishing,
    sentiment,
    training,
    tuning,
    weekly,
)
from touchline.plans.views import LiveViews
from touchline.quality.results import QualityError
from touchline.queries import catalog
from touchline.seasons import (
    HISTORY_SEASONS,
    LIVE_SEASON,
    TEST_SEASONS,
    VALIDATION_SEASONS,
    Season,
)
from touchline.session import build_session
from touchline.sources import news_feed, tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import TableNotFoundError, Warehouse
from touchline.streaming import files, matches, news, runner, team_weeks

# Maps each streaming job to its entry point and source table.
STREAMS = {
    "news-feed": (news.follow_news_feed, tables.NEWS_FEED),
    "scores": (news.follow_scores, tables.RAW_NEWS_ARTICLES),
    "team-weeks": (team_weeks.follow, tables.RAW_NEWS_ARTICLES),
    "standings": (matches.follow_standings, tables.RAW_MATCHES),
    "accuracy": (matches.follow_accuracy, tables.RAW_MATCHES),
}
# Optional additional input streams for `team-weeks`, keyed by parameter name.
SECONDARY_STREAMS = {"scores": tables.SCORE_UPDATES, "raw_matches": tables.RAW_MATCHES}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand accepts only the options it uses."""
    options = {
        "input": {
            "required": True,
            "help": "folder with one <table>.parquet per input table; only read",
        },
        "output": {"required": True, "help": "folder of the tables that jobs write"},
        "season": {
            "type": int,
            "default": LIVE_SEASON.year,
            "help": "first year of the live season",
        },
        "season-start": {
            "type": _parse_timestamp,
            "default": LIVE_SEASON.start,
            "help": "first day of the live season",
        },
        "clock": {
            "type": _parse_timestamp,
            "default": datetime.now(UTC),
            "help": "time of the run; default now",
        },
        "warn-only": {
            "action": "store_false",
            "dest": "strict",
            "help": "go on after a failed check",
        },
        "scorer": {
            "help": "word-list, or the module:function that loads a classifier; default: learned from labels"
        },
        "label-map": {
            "type": json.loads,
            "help": 'what the labels of --scorer mean, like {"LABEL_0": "NEGATIVE"}',
        },
        "league": {"help": "only this league"},
        "matchweek": {"type": int, "help": "only this matchweek"},
        "every": {
            "help": 'such as "5 minutes"; by default, stop when all landed files are done'
        },
        "tidy": {
            "action": "store_true",
            "help": "remove the folders that this run wrote and superseded",
        },
    }
    parser = argparse.ArgumentParser(
        prog="touchline", description="League analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, shared_options: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, allow_abbrev=False
        )
        for option in ("input", "output", *shared_options.split()):
            subparser.add_argument(f"--{option}", **options[option])
        return subparser

    live_options = "season season-start clock warn-only"
    scorer_options = "scorer label-map"
    add_command(
        "weekly-refresh",
        "from landed payloads to published forecasts",
        f"{live_options} {scorer_options}",
    )
    add_command(
        "load-matches", "merge the match feed into the raw matches", "season"
    ).add_argument("--matchday", type=int)
    load_news = add_command(
        "load-news", "merge the news feed into the raw articles", "season-start"
    )
    load_news.add_argument(
        "--sources",
        nargs="+",
        choices=news_feed.FEED_KINDS,
        default=news_feed.FEED_KINDS,
    )
    load_files = add_command(
        "load-files",
        "merge JSON and RSS files into the raw tables",
        "season season-start",
    )
    load_files.add_argument(
        "folder", help="the folder that holds bodies/ and manifest/"
    )
    follow_files = add_command(
        "follow-files",
        "merge JSON and RSS files as they land",
        "season season-start every tidy",
    )
    follow_files.add_argument(
        "folder", help="the folder that holds bodies/ and manifest/"
    )
    for name, help_text, shared_options, seasons in (
        (
            "load-history",
            "upsert past seasons from the match feed",
            "",
            HISTORY_SEASONS,
        ),
        (
            "backfill-history",
            "add missing past seasons from result files",
            "clock",
            HISTORY_SEASONS,
        ),
        (
            "reconcile-history",
            "compare the history and the feed with the result files",
            "",
            HISTORY_SEASONS,
        ),
        (
            "retrain",
            "complete the history, rebuild the features and train the match model",
            "clock",
            HISTORY_SEASONS,
        ),
        (
            "evaluate",
            "compare, tune and backtest the models on test seasons",
            "",
            TEST_SEASONS,
        ),
        (
            "tune",
            "judge all model settings on validation seasons",
            "",
            VALIDATION_SEASONS,
        ),
    ):
        add_command(name, help_text, shared_options).add_argument(
            "--seasons", nargs="+", type=int, default=seasons
        )
    train = add_command("train", "validate and save the match model")
    train.add_argument("--holdout", type=int)
    train.add_argument(
        "--rows-in-task",
        type=int,
        default=MAX_ROWS_IN_TASK,
        help="spread fits that have more rows",
    )
    add_command(
        "score",
        "score the articles that have no sentiment yet",
        f"clock {scorer_options}",
    )
    import_scores = add_command(
        "import-scores",
        "check and store the output of scorers that ran elsewhere",
        "warn-only",
    )
    import_scores.add_argument(
        "scores", help="Parquet with the columns of the score table"
    )
    import_scores.add_argument(
        "--label-maps",
        type=json.loads,
        default={},
        help="a label map for each model_name, as JSON",
    )
    add_command(
        "build", "rebuild and check the clean tables, dimensions and fact", live_options
    )
    add_command("forecast", "forecast and publish the rest of the season", live_options)
    add_command("publish", "store the five matchweek reports", "league matchweek")
    add_command("audit", "count what is stored", "season")
    evaluate_scorer = add_command(
        "evaluate-scorer",
        "judge the scorer on labelled texts",
        f"warn-only {scorer_options}",
    )
    evaluate_scorer.add_argument("--labels", help="a CSV file")
    export_sample = add_command(
        "export-sample", "write headlines as CSV for people to label"
    )
    export_sample.add_argument("folder", help="a folder that does not exist yet")
    export_sample.add_argument("--size", type=int, default=200)
    export_sample.add_argument("--seed", type=int, default=0)
    follow = add_command(
        "follow",
        "keep a table current with landing Parquet files",
        f"season-start every tidy {scorer_options}",
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument("landing", help="the folder in which Parquet files land")
    follow.add_argument(
        "--scores", help="for team-weeks: a folder in which scores land"
    )
    follow.add_argument(
        "--matches",
        dest="raw_matches",
        help="for team-weeks: a folder in which the calendar lands",
    )
    query = add_command(
        "query",
        "run a query with the served settings and store its result",
        "league matchweek",
    )
    query.add_argument("name", choices=catalog.get_queries_by_name(), metavar="name")
    query.add_argument("--club", help="only this club")
    query.add_argument(
        "--next-week",
        action="store_true",
        default=None,
        help="only the next week to play",
    )
    return parser


def run(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    """Run the job selected by `args.command` and return its result, if any."""
    spark = warehouse.spark
    match args.command:
        case "weekly-refresh":
            return weekly.refresh(
                spark,
                args.input,
                args.output,
                _build_season(args),
                args.clock,
                args.strict,
                _build_scorer(args),
            )
        case "load-matches":
            return ingestion.load_matches(warehouse, args.season, args.matchday)
        case "load-news":
            return ingestion.load_news(warehouse, args.season_start, args.sources)
        case "load-files":
            return landing.load_files(warehouse, args.folder, _build_season(args))
        case "follow-files":
            return files.start_file_stream(
                warehouse, args.folder, _build_season(args), args.every
            ).awaitTermination()
        case "reconcile-history":
            return ingestion.reconcile_history(warehouse, args.seasons).filter(
                "status <> 'agree'"
            )
        case "load-history":
            return ingestion.load_history(warehouse, args.seasons)
        case "backfill-history":
            return ingestion.backfill_history(warehouse, args.clock, args.seasons)
        case "retrain":
            return training.retrain(
                spark, args.input, args.output, args.seasons, args.clock
            )
        case "evaluate":
            return evaluation.evaluate_models(
                warehouse.read(tables.HISTORICAL_MATCHES), args.output, args.seasons
            )
        case "tune":
            return tuning.tune_models(
                warehouse.read(tables.HISTORICAL_MATCHES), args.output, args.seasons
            )
        case "train":
            training.train_model(
                warehouse,
                holdout_season=args.holdout,
                max_rows_in_task=args.rows_in_task,
            )
            return warehouse.read(training.MODEL_METRICS)
        case "score":
            return sentiment.score_articles(
                warehouse, args.clock, _build_scorer(args)
            ).filter("is_new")
        case "import-scores":
            scores_df = spark.read.schema(tables.SENTIMENT_SCORES.schema).parquet(
                args.scores
            )
            return sentiment.import_scores(
                warehouse, scores_df, args.label_maps, args.strict
            )
        case "build":
            return build.build_warehouse(
                LiveViews(warehouse, _build_season(args)), args.clock, args.strict
            )
        case "forecast":
            return forecasting.forecast_season(
                LiveViews(warehouse, _build_season(args)), args.clock, args.strict
            )
        case "publish":
            return publishing.publish_matchweek_reports(
                spark, args.input, args.output, args.league, args.matchweek
            )
        case "audit":
            return checks.audit_warehouse(warehouse, args.season)
        case "evaluate-scorer":
            return sentiment.evaluate_scorer(
                warehouse, _build_scorer(args), args.labels, args.strict
            )
        case "export-sample":
            return sentiment.export_labelling_sample(
                warehouse, args.folder, args.size, args.seed
            )
        case "query":
            return warehouse.replace(
                Table("queries", args.name), _run_query(warehouse, args)
            )
        case "follow":
            return _run_stream(warehouse, args)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    secondary_paths = {
        name: vars(args)[name] for name in SECONDARY_STREAMS if vars(args)[name]
    }
    if args.scorer and args.stream != "scores":
        raise UsageError("only the scores stream takes --scorer")
    if secondary_paths and args.stream != "team-weeks":
        raise UsageError("only the team-weeks stream takes --scores and --matches")
    spark, (start_stream, table) = warehouse.spark, STREAMS[args.stream]
    options = {
        "news-feed": {"season_start": args.season_start},
        "scores": {"scorer": _build_scorer(args)},
        "team-weeks": {
            name: runner.read_landing(
                spark, SECONDARY_STREAMS[name], secondary_paths[name]
            )
            for name in secondary_paths
        },
    }
    stream_df = runner.read_landing(spark, table, args.landing)
    start_stream(
        warehouse, stream_df, every=args.every, **options.get(args.stream, {})
    ).awaitTermination()


def _build_season(args: argparse.Namespace) -> Season:
    return Season(args.season, args.season_start)


def _build_scorer(args: argparse.Namespace) -> Scorer | None:
    if args.scorer is None:
        if args.label_map is not None:
            raise UsageError("--label-map needs --scorer")
        return None
    is_custom = args.scorer != "word-list"
    scorer = (
        BatchScorer(args.scorer, pkgutil.resolve_name(args.scorer))
        if is_custom
        else LexiconScorer()
    )
    return replace(scorer, label_map=args.label_map)


def _run_query(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    query = catalog.get_queries_by_name()[args.name]
    filter_names = ("league", "matchweek", "club", "next_week")
    filters = {
        name: value
        for name, value in vars(args).items()
        if name in filter_names and value is not None
    }
    if unsupported := sorted(
        filters.keys() - inspect.signature(query).parameters.keys()
    ):
        raise UsageError(
            f"{args.name} cannot be narrowed by {' or '.join(unsupported)}"
        )
    return query(warehouse.spark, warehouse, **filters)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = run(
            Warehouse(
                build_session(), args.input, args.output, vars(args).get("tidy", False)
            ),
            args,
        )
    except (TableNotFoundError, QualityError, UsageError) as error:
        raise SystemExit(f"{args.command} stopped: {error}") from error
    if result is not None:
        result.show(truncate=30)
