"""The whole silver and gold model of one tables folder, as lazy plans.

``Model`` wires the bronze tables into every silver and gold table in
dependency order::

    readings -> hourly_readings      catalog -> current_apps
    metadata -> current_metadata     reviews -> current_reviews
    current_apps + current_metadata + current_reviews -> game_dimension
    hourly_readings + game_dimension -> hourly_activity -> daily_activity

Nothing runs until an action; each property is built once per model.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gamepulse.plans import gold, silver
from gamepulse.session import use_utc
from gamepulse.sources.bronze import Tables


class Model:
    """Silver and gold plans over bronze DataFrames."""

    def __init__(self, readings: DataFrame, catalog: DataFrame, reviews: DataFrame,
                 metadata: DataFrame, as_of: datetime | None = None):
        self.readings = readings
        self.catalog = catalog
        self.reviews = reviews
        self.metadata = metadata
        self.as_of = as_of or gold.DEFAULT_AS_OF

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str,
                    as_of: datetime | None = None) -> "Model":
        use_utc(spark)
        t = Tables(spark, tables_dir)
        return cls(t.readings(), t.catalog(), t.reviews(), t.metadata(), as_of)

    @cached_property
    def hourly_readings(self) -> DataFrame:
        return silver.hourly_readings(self.readings)

    @cached_property
    def current_apps(self) -> DataFrame:
        return silver.current_apps(self.catalog)

    @cached_property
    def current_metadata(self) -> DataFrame:
        return silver.current_metadata(self.metadata)

    @cached_property
    def current_reviews(self) -> DataFrame:
        return silver.current_reviews(self.reviews)

    @cached_property
    def game_dimension(self) -> DataFrame:
        return gold.game_dimension(self.current_apps, self.current_metadata,
                                   self.current_reviews, self.as_of)

    @cached_property
    def hourly_activity(self) -> DataFrame:
        return gold.hourly_activity(self.hourly_readings, self.game_dimension)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return gold.daily_activity(self.hourly_activity)
