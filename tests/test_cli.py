"""Tests for the command-line interface."""

import pytest

from tests import league
from tests.support import values, write_inputs
from touchline import cli
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import matches


def make_constant_classifier_loader(label: str):
    """Return a loader for a classifier that always predicts `label`.

    The loader is a closure so that it is serialized by value, because executors cannot import this module.
    """
    return lambda: lambda texts: [(label, 0.5)] * len(texts)


load_classifier = make_constant_classifier_loader("meh")


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse = Warehouse(
        spark, write_inputs(tmp_path / "in", **league.TABLES), tmp_path / "out"
    )

    def run(*args):
        cli.main(
            [
                *map(str, args),
                "--input",
                str(tmp_path / "in"),
                "--output",
                warehouse.output_dir,
            ]
        )
        return warehouse

    return run


def test_query_writes_and_prints_result(command, capsys):
    assert (
        command("query", "current_standings")
        .read(Table("queries", "current_standings"))
        .count()
        == 4
    )
    assert "Ashford" in capsys.readouterr().out


def test_query_applies_supported_filters_and_rejects_others(command):
    warehouse = command("query", "matchweek_totals", "--league", "L", "--matchweek", 2)
    assert values(
        warehouse.read(Table("queries", "matchweek_totals")), "matchweek_number"
    ) == [2]
    with pytest.raises(SystemExit, match="cannot be narrowed by matchweek"):
        command("query", "title_board", "--matchweek", 2)
    with pytest.raises(SystemExit):
        command("query", "title_board", "--season", 2020)


def test_score_accepts_custom_scorer_and_label_map(command, tmp_path):
    write_inputs(tmp_path / "in", **league.TABLES | {"sentiment_scores": []})
    warehouse = command(
        "score",
        "--scorer",
        "tests.test_cli:load_classifier",
        "--label-map",
        '{"meh": "NEUTRAL"}',
    )
    scores = values(
        warehouse.read(tables.SENTIMENT_SCORES), "model_name", "sentiment_label"
    )
    assert scores == [("tests.test_cli:load_classifier", "NEUTRAL")] * len(
        league.ARTICLES
    )


def test_options_are_passed_to_job(command, tmp_path):
    command("export-sample", tmp_path / "sample", "--size", 2)
    (csv_path,) = (tmp_path / "sample").glob("*.csv")
    assert len(csv_path.read_text().splitlines()) == 3


def test_stream_stops_after_processing_available_files(command, tmp_path):
    warehouse = command("follow", "standings", tmp_path / "in" / "raw_matches*")
    assert values(warehouse.read(matches.LIVE_STANDINGS), "current_points") == [
        0,
        1,
        4,
        6,
    ]


def test_job_with_missing_prerequisite_exits_with_reason(command):
    with pytest.raises(
        SystemExit, match="forecast stopped: there is no saved match model"
    ):
        command("forecast")


def test_rejects_unknown_query(command):
    with pytest.raises(SystemExit):
        command("query", "no_such_query")
