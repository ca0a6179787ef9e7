"""Queries for evaluating stored forecasts and for comparing, tuning and backtesting models on past seasons."""

from pyspark.sql import DataFrame, SparkSession
from touchline.functions.forecasts import loss_columns
from touchline.models import match_model
from touchline.operators import history
from touchline.queries.context import (
    open_live_views,
    open_warehouse,
    open_history_views,
)
from touchline.seasons import TEST_SEASONS
from touchline.sources.warehouse import Source
