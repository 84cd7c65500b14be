"""Shared plumbing for the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.sources.tables import read_table
from leadflow.sources.versions import latest_version


class Tables:
    """Lazy typed access to the stored tables of one folder.

    Of a live folder, all tables come from the version that was newest when
    this object was made.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.version, self._parts = latest_version(spark, location)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.location, name, self._parts)
