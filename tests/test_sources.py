"""Tests for loading and storing data. All people and malformed CSV lines are synthetic."""

from __future__ import annotations

import itertools
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import add_file, assert_same_rows, write_shop
from tillwise.sources import inbox, scratch
from tillwise.sources.files import Location
from tillwise.sources.schemas import RAW_SOURCES
from tillwise.sources.store import COMPACT_AT, Store
from tillwise.sources.tables import SourceError, Sources, load_raw_sources

LEGACY_HEADER = " Customer Name,EMAIL_ADDR , Signup_Dt,Home City,Marketing Segment"
CATALOG_HEADER = "SKU,item_name,dept,list_price_usd,supplier_cost,in_stock_units"


def write_feed_delivery(data_dir, feed, lines):
    rows = [
        (n, feed, "a.csv", date(2024, 10, 1), n, line)
        for n, line in enumerate(lines, start=1)
    ]
    return write_shop(data_dir, inbox_lines=rows)


def test_reports_missing_source(spark, tmp_path):
    with pytest.raises(SourceError, match="shop_customers is missing"):
        load_raw_sources(spark, str(tmp_path))


def test_reports_missing_columns(spark, tmp_path):
    spark.range(1).toDF("product_id").write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(SourceError, match="products lacks the columns name, category"):
        Sources(spark, str(tmp_path)).require(["products"])


@pytest.mark.parametrize(
    "column", ["customer_id", "device", "duration_minutes", "pages_viewed"]
)
def test_reports_column_missing_from_one_part_file(spark, tmp_path, column):
    for n in range(3):
        add_file(tmp_path, "web_sessions", [(n, 1, "today", "mobile", 1.0, 1)])
    table_dir = tmp_path / "web_sessions.parquet"
    pq.write_table(
        pq.read_table(table_dir).drop_columns(column), table_dir / "part-0001 b.parquet"
    )
    with pytest.raises(
        SourceError, match=f"web_sessions lacks the columns {column} in .*1 b"
    ):
        Sources(spark, str(tmp_path)).require(["web_sessions"])


def test_null_and_extreme_values_are_not_reported_as_missing_columns(spark, tmp_path):
    for row in [(1,), (2, -(2**63) + 7, "\U0010fffd", None, -1.7e308, -(2**31) + 7)]:
        add_file(tmp_path, "web_sessions", [row])
    assert Sources(spark, str(tmp_path))["web_sessions"].count() == 2


def test_loaded_sources_are_available_to_sql(spark, awkward_shop):
    report = (
        load_raw_sources(spark, awkward_shop)
        .select("source_name", "row_count")
        .distinct()
    )
    assert_same_rows(
        report, [(name, spark.table(name).count()) for name in RAW_SOURCES]
    )


def test_all_short_fields_parse_according_to_csv_grammar(spark, tmp_path):
    symbols = ['"', ",", " ", "a", "\\", "\r", "\0", "#"]
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(symbols, repeat=n)
    ]
    texts += [
        '"' + 'long, ""quoted"" ' * 20_000 + '"',
        "\N{ZERO WIDTH NO-BREAK SPACE}é😀",
        "a\nb",
    ]
    lines = [
        fmt.format(text)
        for text in texts
        for fmt in ("{},b,,d,e", "a,{},d,e", "a,,,,{}")
    ]

    def parse_line(line):
        fields = re.findall(r'("(?:[^"]|"")*"|[^",]*),', line + ",")
        if len(fields) != 5 or ",".join(fields) != line:
            return "malformed", *[None] * 5
        return "loaded", *[
            (f[1:-1].replace('""', '"') if '"' in f else f) or None for f in fields
        ]

    data_dir = write_feed_delivery(tmp_path, "legacy", [LEGACY_HEADER, *lines])
    actual = inbox.load_legacy_export_files(spark, data_dir)
    expected = [
        (n, "a.csv", *parse_line(line)) for n, line in enumerate(lines, start=2)
    ]
    assert_same_rows(actual, expected)


def test_catalog_rejects_malformed_and_out_of_range_numbers(spark, tmp_path):
    valid = [' -9223372036854775808 , a ,,1.50," 2 ",2147483647', ",,,,,"]
    invalid = [
        f"{sku},a,b,1,1,1"
        for sku in ("9223372036854775808", "+1", "1.0", "\t1", " ", "١")
    ]
    invalid += [
        f"1,a,b,{price},1,1"
        for price in ("$12.50", ".5", "5.", "1e3", "NaN", "9" * 400)
    ]
    invalid += [f"1,a,b,1,1,{stock}" for stock in ("2147483648", "sold out", "-")]
    data_dir = write_feed_delivery(
        tmp_path, "catalog", [CATALOG_HEADER, *valid, "", *invalid]
    )
    store = Store(spark, str(tmp_path / "out"))
    inbox.load_catalog_files(spark, data_dir, store.root.path)

    assert_same_rows(
        store.read("catalog_loaded_rows").select(*inbox.CATALOG_FEED.columns),
        [(-(2**63), " a ", None, 1.5, 2.0, 2**31 - 1), (None,) * 6],
    )
    rejected_df = store.read("catalog_refused_lines").select("line_text", "reason")
    assert_same_rows(rejected_df, [(line, "bad_value") for line in invalid])


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("t", spark.range(3), {"progress": 1})
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('the last task fails')) AS id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.replace("t", failing_df, {"progress": 2})
    assert (store.read("t").count(), store.note("t")) == (3, {"progress": 1})

    store.replace("t", spark.range(2))
    assert store.read("t").count() == 2
    assert [Path(folder).name for folder in store.superseded("t")] == [
        "v00000001",
        "v00000002",
    ]


def test_external_readers_see_only_current_rows_after_replace(spark, tmp_path):
    for num_rows in (5, 3):
        Store(spark, str(tmp_path)).replace("t", spark.range(num_rows))
    recursive_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "t")
    )
    assert len(pq.read_table(tmp_path / "t")) == recursive_df.count() == 3


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    pq.write_to_dataset(pa.table({"id": [7]}), tmp_path / "t")
    with pytest.raises(FileExistsError):
        Store(spark, str(tmp_path)).replace("t", spark.range(2))
    assert pq.read_table(tmp_path / "t").to_pylist() == [{"id": 7}]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    base_df = spark.range(50_000).selectExpr("id", "0 AS step")
    store.upsert("t", base_df, ["id"])
    for step in range(1, COMPACT_AT + 1):
        store.upsert(
            "t", scratch.literal_rows(spark, [(7, step)], "id: long, step: int"), ["id"]
        )
    assert store.commit("t").versions == ["v00000001", "v00000017", "v00000018"]
    assert store.read("t").selectExpr("count(*)", "sum(step)").first() == (
        50_000,
        COMPACT_AT,
    )


def test_upserts_overwrite_by_key_and_are_compacted(spark, tmp_path):
    store, expected = Store(spark, str(tmp_path)), {}
    for step in range(COMPACT_AT + 2):
        key = [None, 1, step][step % 3]
        update_df = scratch.literal_rows(spark, [(key, step)], "key: int, step: int")
        store.upsert("t", update_df, ["key"])
        expected[key] = step
    assert_same_rows(store.read("t"), list(expected.items()))
    assert len(store.commit("t").versions) == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_replace_scratch_table_deletes_only_scratch_files(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3), "numbers")
    file, *_ = scratch_df.inputFiles()
    assert (
        scratch.replace_scratch_table(
            scratch_df, scratch_df.where("id > 0"), "numbers"
        ).count()
        == 2
    )
    assert not Location(spark, file).exists()
    stored_df = Store(spark, str(tmp_path)).replace("t", spark.range(3))
    with pytest.raises(KeyError):
        scratch.replace_scratch_table(stored_df, stored_df, "numbers")
    assert stored_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
