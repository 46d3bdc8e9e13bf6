"""Helpers for building small input datasets and comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections import namedtuple
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillwise import crosscheck
from tillwise.sources.files import Location
from tillwise.sources.schemas import SCHEMAS, to_arrow_schema
from tillwise.sources.scratch import materialize


def get_supplied_data_dir(scale: str) -> str:
    """Return the directory of the supplied tables for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def add_file(data_dir: Path, source: str, rows: Sequence[tuple]) -> None:
    """Append a Parquet file to a source table; rows may omit trailing nulls."""
    schema = to_arrow_schema(SCHEMAS[source])
    table_dir = Path(data_dir) / f"{source}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def write_shop(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables and return their directory; unspecified tables are empty."""
    for source in SCHEMAS:
        add_file(data_dir, source, tables.get(source, []))
    return str(data_dir)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Materialize rows as a multi-file scratch table."""
    return materialize(spark.createDataFrame(rows, schema), "test")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for source in SCHEMAS:
        path = Path(data_dir) / f"{source}.parquet"
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            source
        )
    return connection


def _to_named_tuples(arrow_table: pa.Table) -> list[tuple]:
    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    record = namedtuple("record", arrow_table.column_names, rename=True)
    return list(
        map(
            record,
            *[
                map(strip_timezone, column.to_pylist())
                for column in arrow_table.columns
            ],
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as named tuples, with UTC timestamps regardless of the system time zone."""
    return _to_named_tuples(df.toArrow())


def _fetch_sql_table(query_name: str, data_dir: str) -> pa.Table:
    return (
        connect_duckdb(data_dir)
        .sql(crosscheck.build_statement(query_name))
        .to_arrow_table()
    )


def fetch_sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named DuckDB query and return its rows as named tuples."""
    return _to_named_tuples(_fetch_sql_table(query_name, data_dir))


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_same_rows(
    got: Sequence[tuple] | DataFrame, wanted: Sequence[tuple] | DataFrame
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    got, wanted = (
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (got, wanted)
    )
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"
    for left, right in zip(sorted(got, key=_sort_key), sorted(wanted, key=_sort_key)):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that a result's columns, types and rows match those of the named DuckDB query."""
    got = result.toArrow() if isinstance(result, DataFrame) else result
    wanted = _fetch_sql_table(query_name, data_dir)
    got_types, wanted_types = (
        [(field.name, str(field.type).split("[")[0]) for field in side.schema]
        for side in (got, wanted)
    )
    assert got_types == wanted_types, f"{got_types} != {wanted_types}"
    assert_same_rows(_to_named_tuples(got), _to_named_tuples(wanted))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(table_name: str, committed: bool, write: int = 1) -> Iterator[None]:
    """Inject and expect a crash just before or after the given write to a table commits."""
    original_publish = Location.publish_text
    write_counter = itertools.count(1)

    def publish_with_crash(location: Location, text: str) -> None:
        should_crash = (
            f"/{table_name}/" in location.path and next(write_counter) == write
        )
        if committed or not should_crash:
            original_publish(location, text)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    with mock.patch.object(Location, "publish_text", publish_with_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield
