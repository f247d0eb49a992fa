"""Queries that export the box scores and return the published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from courtledger.plans.sandbox import Sandbox
from courtledger.sources.dataset import load
from courtledger.storage.scratch import pin

_DISPLAY_COLUMNS = ("game_date", "team", "opponent", "player_name", "points_scored")
