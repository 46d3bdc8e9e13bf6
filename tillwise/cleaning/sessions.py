"""Clean web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import parse_timestamp
from tillwise.sources.tables import Sources


def parse_session_dates(sessions: DataFrame) -> DataFrame:
    """Parse ``session_date`` as a timestamp; invalid values become null."""
    return sessions.withColumn("session_date", parse_timestamp("session_date"))


def clean_web_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all web sessions with ``session_date`` parsed as a UTC timestamp."""
    sources = Sources(spark, data_dir)
    store = sources.stamping_store(output_dir, "web_sessions")
    return store.replace(
        "clean_web_sessions", parse_session_dates(sources["web_sessions"])
    )
