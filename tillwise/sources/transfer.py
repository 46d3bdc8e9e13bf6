"""Ingest raw data from the shop database and the two CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_date
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import running_sums
from tillwise.session import concurrently
from tillwise.sources.database import read_database_table
from tillwise.sources.files import Location
from tillwise.sources.inbox import (
    CATALOG_FEED,
    LEGACY_FEED,
    Feed,
    loaded_rows,
    parse_deliveries,
    refused_lines,
)
from tillwise.sources.schemas import RAW_SOURCES, SHOP_TABLES
from tillwise.sources.tables import SourceError, load_raw_sources


def read_delivered_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a CSV file, or a directory of them, into the ``inbox_lines`` schema.

    The delivery date is the file's modification date. Large files are read in parallel
    blocks, and lines are numbered afterwards by block and position within the block.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_modification_time").alias("changed"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    lines = running_sums(
        raw, ["changed", "file_name", "block", "place"], {"line_id": F.lit(1)}
    )
    file_offsets = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id")
    )
    return lookup_join(lines, file_offsets, "file_name", ["line_id"]).select(
        "line_id",
        F.lit(feed.name).alias("feed"),
        "file_name",
        utc_date("changed").alias("delivered_on"),
        (F.col("line_id") - F.col("first_line_id") + 1).cast("int").alias("line_no"),
        "line_text",
    )


def parse_export(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Parse and validate a full CSV export, raising if it is missing or has an invalid header."""
    if not Location(spark, path).exists():
        raise SourceError(f"the {feed.name} export is missing: nothing at {path}")
    parsed = parse_deliveries(read_delivered_files(spark, path, feed), feed)
    for row in parsed.where(F.col("outcome") == "bad_header").take(1):
        raise SourceError(f"{row.file_name} lacks the header {', '.join(feed.header)}")
    return parsed


def import_sources(
    spark: SparkSession, database: str, legacy_csv: str, catalog_csv: str, data_dir: str
) -> DataFrame:
    """Import the shop database and the two CSV exports into a new input directory as Parquet.

    ``database`` is a SQLite file or a JDBC URL. Nothing is written unless all inputs are usable.
    Malformed CSV lines go to ``refused_lines.parquet``. Returns a column profile of each source.
    """
    tables = {name: read_database_table(spark, database, name) for name in SHOP_TABLES}
    legacy = parse_export(spark, legacy_csv, LEGACY_FEED)
    catalog = parse_export(spark, catalog_csv, CATALOG_FEED)
    tables["legacy_customers"] = loaded_rows(legacy).withColumnRenamed(
        "line_id", "row_id"
    )
    tables["supplier_catalog"] = loaded_rows(catalog)

    outputs = {name: df.select(*RAW_SOURCES[name]) for name, df in tables.items()}
    outputs["refused_lines"] = refused_lines(legacy).union(refused_lines(catalog))
    concurrently(
        spark,
        *[
            partial(df.write.parquet, f"{data_dir}/{name}.parquet")
            for name, df in outputs.items()
        ],
    )
    return load_raw_sources(spark, data_dir)
