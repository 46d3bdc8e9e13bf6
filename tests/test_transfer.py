"""Round-trip tests for SQLite and CSV files. All people and malformed lines are synthetic."""

from __future__ import annotations

import csv
import sqlite3
from contextlib import closing

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, collect_rows, settings
from tillwise.sources import transfer
from tillwise.sources.schemas import DATABASE_NAMES, SHOP_TABLES
from tillwise.sources.tables import SourceError, Sources

LEGACY_HEADER = [
    " Customer Name",
    "EMAIL_ADDR ",
    " Signup_Dt",
    "Home City",
    "Marketing Segment",
]
CATALOG_HEADER = "SKU,item_name,dept,list_price_usd,supplier_cost,in_stock_units"
PEOPLE = [
    (f" Person {n}", f"p{n}@x.example", "March 5, 2021", None, "Gold")
    for n in range(900)
]


@pytest.fixture
def raw_files(tmp_path) -> list[str]:
    """The paths of a database file, a legacy export, a catalog folder and the folder to fill."""
    tables = generate_edge_case_tables()
    with closing(sqlite3.connect(tmp_path / "shop.db")) as connection, connection:
        for source, (primary_key, *value_columns) in SHOP_TABLES.items():
            name, placeholders = DATABASE_NAMES.get(source, source), "?" + ", ?" * len(
                value_columns
            )
            columns = ", ".join([f"{primary_key} INTEGER PRIMARY KEY", *value_columns])
            connection.execute(f"CREATE TABLE {name} ({columns})")
            connection.executemany(
                f"INSERT INTO {name} VALUES ({placeholders})", tables[source]
            )
    with open(tmp_path / "legacy.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([LEGACY_HEADER, *PEOPLE])
    (tmp_path / "catalog").mkdir()
    (tmp_path / "catalog/a.csv").write_text(
        f"{CATALOG_HEADER}\n1,Kettle,Home,9.5,4,12\n2,cut o\n"
    )
    return [
        str(tmp_path / name) for name in ("shop.db", "legacy.csv", "catalog", "data")
    ]


def test_imported_sources_match_raw_rows(spark, raw_files, awkward_shop):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        transfer.import_sources(spark, *raw_files)
    imported = Sources(spark, raw_files[-1])
    original = Sources(spark, awkward_shop)

    for name in SHOP_TABLES:
        assert_same_rows(imported[name], original[name])
    assert [
        row[1:] for row in sorted(collect_rows(imported["legacy_customers"]))
    ] == PEOPLE
    assert collect_rows(imported["supplier_catalog"]) == [
        (1, "Kettle", "Home", 9.5, 4.0, 12)
    ]
    rejected_df = spark.read.parquet(f"{raw_files[-1]}/refused_lines.parquet")
    assert collect_rows(rejected_df.select("line_text", "reason")) == [
        ("2,cut o", "malformed")
    ]


@pytest.mark.parametrize(
    ("place", "message"), [(0, "table customers"), (1, "legacy export")]
)
def test_import_fails_on_missing_file(spark, raw_files, tmp_path, place, message):
    raw_files[place] += ".absent"
    with pytest.raises(SourceError, match=message):
        transfer.import_sources(spark, *raw_files)
    assert not (tmp_path / "data").exists()


def test_import_fails_on_catalog_header_mismatch(spark, raw_files, tmp_path):
    (tmp_path / "catalog/other.csv").write_text("a,b,c,d,e,f\n1,Kettle,Home,9.5,4,12\n")
    with pytest.raises(SourceError, match="other.csv lacks the header"):
        transfer.import_sources(spark, *raw_files)
    assert not (tmp_path / "data").exists()
