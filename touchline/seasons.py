"""The default season calendar. A season is identified by its start year."""

from dataclasses import dataclass
from datetime import UTC, datetime


@dataclass(frozen=True)
class Season:
    """A season in progress. News published before `start` is not attributed to it."""

    year: int
    start: datetime


LIVE_SEASON = Season(2026, datetime(2026, 8, 15, tzinfo=UTC))

# Seasons loaded for training.
HISTORY_SEASONS = tuple(range(2015, 2026))
# Hyperparameters are tuned on the validation seasons and evaluated on the later test seasons.
VALIDATION_SEASONS = (2018, 2019)
TEST_SEASONS = tuple(range(2020, 2026))
# Matchdays after which past title races are backtested.
CHECKPOINTS = (5, 10, 15, 20, 25, 30, 35)
