"""Test data for a synthetic four-club league, small enough to verify results by hand."""

from tests.support import at

CLUBS = ("Ashford", "Brookby", "Calder", "Dunmere")
LOADED_AT = at("2026-09-01 06:00")

TEAM_NAME_LOOKUP_ROWS = [
    (f"{club} FC", "L", club, club, club, order) for order, club in enumerate(CLUBS)
]
TEAM_ALIAS_ROWS = [(club, "L", club) for club in CLUBS]


def make_match(match_id, week, kickoff, home, away, score=None, **overrides) -> dict:
    """Build a raw match row. Omit `score` for a match that has not been played yet."""
    score_fields = dict(zip(("score_home", "score_away"), score or ()))
    return {
        "league": "L",
        "id": match_id,
        "season": 2026,
        "matchday": week,
        "status": "FINISHED" if score else "TIMED",
        "utc_date": at(f"2026-{kickoff} 15:00"),
        "home_team_name": f"{home} FC",
        "away_team_name": f"{away} FC",
        "ingested_at": LOADED_AT,
        **score_fields,
        **overrides,
    }


def make_article(url, published, title, search_term="Ashford", **overrides) -> dict:
    """Build a raw article row."""
    timestamps = {"published_at": f"2026-{published}:00Z", "ingested_at": LOADED_AT}
    return {
        "league": "L",
        "url": url,
        "title": title,
        "team_query": search_term,
        **timestamps,
        **overrides,
    }


def score(url, label, confidence) -> dict:
    """Build a sentiment score row."""
    sentiment = {"sentiment_label": label, "sentiment_score": confidence}
    return {
        "league": "L",
        "article_url": url,
        "model_name": "tone3-base",
        "scored_at": LOADED_AT,
        **sentiment,
    }


MATCHES = [
    make_match(1, 1, "08-22", "Ashford", "Brookby", (2, 0)),
    make_match(2, 1, "08-23", "Calder", "Dunmere", (1, 1)),
    make_match(3, 2, "08-30", "Brookby", "Calder", (0, 3)),
    make_match(4, 2, "08-30", "Dunmere", "Ashford", (0, 1)),
    make_match(5, 3, "09-13", "Ashford", "Calder"),
    make_match(6, 3, "09-13", "Brookby", "Dunmere"),
]
ARTICLES = [
    make_article("preview", "08-20 09:00", "Ashford confident ahead of Brookby visit"),
    make_article("single", "08-25 09:00", "Injuries pile up at Calder", "Calder"),
    make_article(
        "round-up", "08-26 09:00", "Ashford, Brookby and Calder all chase a winger"
    ),
    make_article("report", "08-30 20:00", "Ashford edge past Dunmere"),
    make_article("nameless", "08-21 09:00", "Ticket office opens late", "Dunmere"),
    make_article(
        "aside", "08-24 09:00", "Brookby sign a former Dunmere keeper", "Brookby"
    ),
]
SCORES = [
    score("preview", "POSITIVE", 0.9),
    score("single", "NEGATIVE", 0.8),
    score("round-up", "POSITIVE", 0.7),
    score("report", "POSITIVE", 0.6),
    score("nameless", "NEUTRAL", 0.5),
    score("aside", "POSITIVE", 0.5),
]

TABLES = {
    "team_name_lookup": TEAM_NAME_LOOKUP_ROWS,
    "team_aliases": TEAM_ALIAS_ROWS,
    "raw_matches": MATCHES,
    "raw_news_articles": ARTICLES,
    "sentiment_scores": SCORES,
}
