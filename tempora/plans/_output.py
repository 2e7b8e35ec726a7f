"""Shared output step of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.session import new_location
from tempora.sources.tables import conform, save_and_reload


def keep(spark: SparkSession, df: DataFrame, name: str, columns: str, out: str | None = None) -> DataFrame:
    """Conform ``df`` to ``columns``, write it to ``out`` (or a new location) and reload it."""
    return save_and_reload(conform(df, columns), out or new_location(spark, name))
