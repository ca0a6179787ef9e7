"""Tests for parsing and loading payloads and files. All payloads, including the malformed ones, are synthetic."""

import csv
import io
import json
import re
from xml.etree import ElementTree

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_input,
    to_records,
    values,
    write_inputs,
)
from touchline.plans import ingestion
from touchline.queries import ingestion as queries
from touchline.sources import news_feed, payloads, tables
from touchline.sources.warehouse import Warehouse

FIXED_NOW = at("2027-01-07 09:00")
CSV_HEADER = "Date,HomeTeam,AwayTeam,FTHG,FTAG\n"


def make_news_payloads(kind, *bodies, team=None, first_id=0):
    common_fields = {
        "league": "L",
        "run_at": FIXED_NOW,
        "kind": kind,
        "team_query": team,
        "request_url": "https://orvelsport.example",
    }
    return [
        common_fields | {"payload_id": payload_id, "body": body}
        for payload_id, body in enumerate(bodies, first_id)
    ]


def make_rss_feed(*items):
    return f"<?xml version='1.0'?><rss><channel><title>Feed</title>{''.join(items)}</channel></rss>"


def test_search_payload_parsing_keeps_every_entry(spark):
    results = [
        {"webUrl": "u", "fields": {"bodyText": "😀" * 5001}},
        {"fields": ""},
        None,
    ]
    feed = make_news_payloads(
        "fulltext", json.dumps({"response": {"results": results}})
    ) + make_news_payloads("headline", '{"articles": [{}]}', "{}")
    parsed_df = news_feed.parse(make_df(spark, tables.NEWS_FEED, feed))
    assert values(
        payloads.get_accepted_rows(parsed_df),
        "kind",
        "position",
        "url",
        "content",
        "author",
    ) == [
        ("fulltext", 0, "u", "😀" * 5000, None),
        ("fulltext", 1, "", "", None),
        ("fulltext", 2, "", "", None),
        ("headline", 0, "", "", None),
    ]
    assert values(
        payloads.get_rejected_rows(parsed_df, "kind", "payload_id"),
        "kind",
        "payload_id",
    ) == [("headline", 1)]


def test_rss_text_is_decoded_and_malformed_feeds_are_rejected(spark):
    titles = "<media:title>no</media:title><title> R &amp; <![CDATA[<b>]]> </title>"
    item = f"<item>{titles}<link>u</link><link>v</link></item>"
    valid = make_rss_feed("<item/>", item)
    bodies = [
        valid,
        valid + "\n<!-- cached -->",
        make_rss_feed(),
        valid[:-6],
        valid + "junk",
        make_rss_feed(item, "<item>a & b</item>"),
        "<html/>",
    ]
    parsed_df = news_feed.parse(
        make_df(spark, tables.NEWS_FEED, make_news_payloads("rss", *bodies))
    )
    accepted_df = payloads.get_accepted_rows(parsed_df)
    assert values(
        accepted_df,
        "payload_id",
        "position",
        "url",
        "title",
        "description",
        "source_name",
    ) == [
        (payload_id, *fields, "", "Orvel Sport")
        for payload_id in (0, 1)
        for fields in [(0, "", ""), (1, "u", " R & <b> ")]
    ]
    assert values(
        payloads.get_rejected_rows(parsed_df, "payload_id"), "payload_id"
    ) == [3, 4, 5, 6]


def test_payload_with_two_rss_documents_is_quarantined(spark):
    feed = make_rss_feed(
        "<item><title><![CDATA[</rss> ends a feed and <rss> opens it]]></title></item>"
    )
    suffixes = [
        feed,
        "\n<!-- again -->\n<rss version='2.0'></rss>",
        "\N{BYTE ORDER MARK}" + feed,
    ]
    parsed_df = news_feed.parse(
        make_df(
            spark,
            tables.NEWS_FEED,
            make_news_payloads("rss", feed, *(feed + suffix for suffix in suffixes)),
        )
    )
    assert values(payloads.get_accepted_rows(parsed_df), "payload_id") == [0]
    assert values(
        payloads.get_rejected_rows(parsed_df, "payload_id"), "payload_id"
    ) == [1, 2, 3]


def test_sample_rss_parsing_matches_elementtree(spark, small):
    expected = []
    for payload in read_input(small, tables.NEWS_FEED):
        try:
            items = list(ElementTree.fromstring(payload["body"] or "").iter("item"))
        except ElementTree.ParseError:
            items = []
        for position, item in enumerate(items):
            expected.append(
                (
                    payload["payload_id"],
                    position,
                    *(
                        item.findtext(tag, "")
                        for tag in ("link", "title", "description")
                    ),
                )
            )
    parsed_df = payloads.get_accepted_rows(
        news_feed.parse(Warehouse(spark, small).read(tables.NEWS_FEED), ["rss"])
    )
    assert values(
        parsed_df, "payload_id", "position", "url", "title", "description"
    ) == sorted(expected)


def test_falls_back_to_rss_only_for_teams_without_search_results(spark, tmp_path):
    def make_search_body(*urls, seen_date="20260901T100000Z"):
        return json.dumps(
            {"articles": [{"url": url, "seendate": seen_date} for url in urls]}
        )

    def make_item(url, title):
        return f"<item><link>{url}</link><title>{title}</title><pubDate>1 Sep 2026 11:00 +0100</pubDate></item>"

    feed = [
        *make_news_payloads(
            "headline", make_search_body("shared", ""), team="Ash", first_id=1
        ),
        *make_news_payloads(
            "headline",
            make_search_body("shared"),
            make_search_body("old", seen_date="20260814T235959Z"),
            team="Birch",
            first_id=2,
        ),
        *make_news_payloads(
            "headline", make_search_body("stranger"), team="Nobody", first_id=4
        ),
        *make_news_payloads(
            "rss",
            make_rss_feed(
                make_item("both", "Ash v BIRCHES"),
                make_item("ash", "Ash"),
                make_item("shared", "Birch"),
            ),
            first_id=5,
        ),
    ]
    lookup = [
        (name, "L", name, name, None, order)
        for order, name in enumerate(["Ash", "Birch"])
    ]
    input_dir = write_inputs(
        tmp_path / "in", news_feed=feed, team_name_lookup=lookup, raw_news_articles=None
    )
    articles_df = ingestion.load_news(Warehouse(spark, input_dir, tmp_path / "all"))
    assert values(articles_df, "url", "team_query", "published_at") == [
        ("both", "Birch", "2026-09-01T10:00:00+00:00"),
        ("shared", "Ash", "2026-09-01T10:00:00+00:00"),
    ]
    search_only_df = ingestion.load_news(
        Warehouse(spark, input_dir, tmp_path / "some"), at("2026-08-01"), ["headline"]
    )
    assert values(search_only_df, "url") == ["old", "shared"]


def test_backfill_skips_loaded_seasons_and_rejects_leagues_with_unknown_teams(
    spark, tmp_path
):
    files = [
        ("a", "good", 2015, CSV_HEADER + "8/8/15,A,B,1,0\n9/8/15,B,A,0,0"),
        ("b", "good", 2010, CSV_HEADER + "8/8/10,A,Unwanted,1,0"),
        ("c", "bad", 2015, CSV_HEADER + "8/8/15,A,B,1,0"),
        ("d", "bad", 2016, CSV_HEADER + "8/8/16,Zed,Ems,1,0"),
    ]
    lookup = [
        (f"{name} FC", league, name, name, name, None)
        for name in "AB"
        for league in ("good", "bad")
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        result_files=files,
        team_name_lookup=lookup,
        historical_matches=None,
    )
    warehouse = Warehouse(spark, input_dir, tmp_path / "out")
    assert ingestion.backfill_history(warehouse, FIXED_NOW).count() == 2
    assert ingestion.backfill_history(warehouse, FIXED_NOW).count() == 0
    history_df = warehouse.read(tables.HISTORICAL_MATCHES)
    assert values(
        history_df, "league", "matchday", "home_team_name", "home_team_id"
    ) == [
        ("good", 1, "A FC", None),
        ("good", 2, "B FC", None),
    ]
    assert to_records(warehouse.read(ingestion.REFUSED_LEAGUES)) == [
        {"league": "bad", "unknown_names": ["Ems", "Zed"]}
    ]
    assert to_records(warehouse.read(ingestion.SKIPPED_SEASONS)) == [
        {"league": "good", "season": 2015}
    ]


def test_live_and_historical_seasons_are_loaded_separately(spark, tmp_path):
    def make_payload(payload_id, season, *matches):
        body = json.dumps(
            {
                "matches": [
                    {"id": i, "matchday": day, "status": status}
                    for i, day, status in matches
                ]
            }
        )
        return (
            payload_id,
            "L",
            season,
            None,
            FIXED_NOW,
            body if matches else "Too many requests",
        )

    feed = [
        make_payload(1, 2026, (1, 1, "FINISHED"), (2, 2, "TIMED")),
        make_payload(2, 2024, (3, 1, "FINISHED"), (4, 1, "CANCELLED")),
        make_payload(3, 2023),
    ]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path / "in", match_feed=feed), tmp_path / "out"
    )
    assert values(ingestion.load_history(warehouse), "id", "season_label") == [
        (3, "2024-2025")
    ]
    assert values(warehouse.read(ingestion.FAILED_SEASONS), "season") == [2023]
    assert not (tmp_path / "out" / "bronze").exists()
    assert values(ingestion.load_matches(warehouse, matchday=2), "id") == [2]
    assert values(ingestion.load_matches(warehouse), "id") == [1, 2]


@pytest.mark.parametrize(
    ("load", "rejects"),
    [
        (ingestion.load_matches, ingestion.MATCH_FEED_REJECTS),
        (ingestion.load_history, ingestion.MATCH_FEED_REJECTS),
        (ingestion.load_news, ingestion.NEWS_FEED_REJECTS),
    ],
)
def test_load_is_idempotent(warehouse, load, rejects):
    first_load_df = load(warehouse)
    rejected_df = warehouse.read(rejects)
    assert_same_rows(load(warehouse), first_load_df)
    assert_same_rows(warehouse.read(rejects), rejected_df)
