"""Read shop tables from the source database in parallel, partitioned by key range."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import get_shuffle_partitions
from tillwise.sources.schemas import (
    DATABASE_NAMES,
    SHOP_TABLES,
    to_arrow_schema,
    to_ddl,
)
from tillwise.sources.tables import SourceError


def read_database_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read the shop table ``name`` with its declared schema.

    ``database`` is a JDBC URL or the path to a SQLite file mounted on every executor.
    """
    reader = _read_jdbc if database.startswith("jdbc:") else _read_sqlite
    return reader(spark, database, DATABASE_NAMES.get(name, name), SHOP_TABLES[name])


def _read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: dict[str, str],
    connections: int = 8,
) -> DataFrame:
    partition_col = next(iter(columns))
    bounds_query = f"(SELECT min({partition_col}) AS lowest, max({partition_col}) AS highest FROM {table}) extent"
    min_id, max_id = (
        int(bound or 0) for bound in spark.read.jdbc(url, bounds_query).first()
    )
    df = spark.read.jdbc(url, table, partition_col, min_id, max_id, connections)
    return df.select(*[F.col(column).cast(dtype) for column, dtype in columns.items()])


def _read_sqlite(
    spark: SparkSession, file: str, table: str, columns: dict[str, str]
) -> DataFrame:
    uri = f"{Path(file).resolve().as_uri()}?mode=ro"
    schema = to_arrow_schema(columns)
    query = f"SELECT {', '.join(columns)} FROM {table} WHERE rowid BETWEEN ? AND ?"
    bounds_query = (
        f"SELECT (SELECT min(rowid) FROM {table}), (SELECT max(rowid) FROM {table})"
    )
    try:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            connection.execute(query, (1, 0))
            min_id, max_id = (
                bound or 0 for bound in connection.execute(bounds_query).fetchone()
            )
    except sqlite3.Error as error:
        raise SourceError(f"table {table} of {file} can't be read: {error}") from error
    num_partitions = get_shuffle_partitions(spark)
    id_span = max_id - min_id + 1

    def read_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as task_connection:
            for partition in (
                partition for batch in batches for partition in batch["id"].to_pylist()
            ):
                start, stop = (
                    min_id + id_span * n // num_partitions
                    for n in (partition, partition + 1)
                )
                cursor = task_connection.execute(query, (start, stop - 1))
                while rows := cursor.fetchmany(10_000):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    return spark.range(0, num_partitions, 1, num_partitions).mapInArrow(
        read_partitions, to_ddl(columns)
    )
