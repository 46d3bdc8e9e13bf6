"""Compare the generic operators with brute-force results on data with ties, nulls and hot keys."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings, table
from tillwise.operators.as_of import as_of_join
from tillwise.operators.components import connected_components
from tillwise.operators.fuzzy import within_one_edit
from tillwise.operators.joins import find_hot_keys, lookup_join
from tillwise.operators.quantiles import exact_quantiles, integer_median
from tillwise.operators.ranking import running_sums

QUANTILE_LEVELS = [0.0, 0.2, 0.25, 0.5, 0.95, 1.0]


def quantile(values, level):
    ordered = sorted(Fraction(value) for value in values if value is not None)
    position = Fraction(str(level)) * (len(ordered) - 1)
    lower = ordered[math.floor(position)]
    upper = ordered[math.ceil(position)]
    return lower + (upper - lower) * (position - math.floor(position))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table in which a third of the keys are 0 and a third are null."""
    rows = [(n, [0, None, n % 500][n % 3]) for n in range(9000)]
    return table(spark, rows, "id bigint, key bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("fans_out", [False, True])
def test_salted_join_equals_plain_join(spark, without_broadcasts, facts, how, fans_out):
    lookup_rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (999, "e")]
    lookup_df = table(spark, lookup_rows, "key int, v string")
    salted_df = lookup_join(facts, lookup_df, "key", ["id"], how, fans_out=fans_out)
    assert_same_rows(salted_df, facts.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_balanced_across_partitions(
    spark, without_broadcasts, facts
):
    lookup_df = spark.range(500).toDF("key").withColumn("v", F.col("key") + 1)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts, lookup_df, "key", ["id"], "left")
        sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id(), "v").collect()
        )
    assert len(sizes) == 8 and max(sizes.values()) < 1.5 * 9000 / 8


def test_hot_key_threshold_depends_only_on_shuffle_partition_count(spark):
    df = spark.range(400_000).selectExpr("greatest(id, 100) AS key", "id % 2 AS parity")
    for num_partitions, expected_counts in [(8, [0, 2]), (5000, [1, 2])]:
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert (
                list(map(len, find_hot_keys(df, ["key"], ["parity"])))
                == expected_counts
            )


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts, capsys):
    lookup_df = table(spark, [(n, n) for n in range(500)], "key bigint, v bigint")
    for threshold, is_broadcast in [("10m", True), ("100b", False)]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            lookup_join(facts, lookup_df, "key", ["id"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("broadcast_limit", ["10m", -1], ids=["small", "large"])
def test_as_of_join_finds_the_latest_event(spark, broadcast_limit):
    rng = random.Random(1)
    timestamps = [
        None,
        *[day * 86_400 + s for day in (-1, 0, 1, 40, 900) for s in (0, 1, 86_399)],
    ]
    probes, events = (
        [
            (n, rng.choice([1, 1, 2, 3, 4, 5, None]), rng.choice(timestamps))
            for n in range(count)
        ]
        for count in (300, 40)
    )
    for rows in (probes, events):  # Add keys that stay below the hot-key threshold.
        rows += [(1000 + n, 10 + n % 30, rng.choice(timestamps)) for n in range(150)]

    def make_df(rows, id_column):
        df = table(spark, rows, f"{id_column} bigint, key bigint, time bigint")
        return df.withColumn("time", F.timestamp_seconds("time"))

    def find_latest_event_id(key, time):
        candidates = [
            (t, n) for n, k, t in events if k == key and None not in (key, time, t)
        ]
        return max(
            (event for event in candidates if event[0] <= time), default=(None, None)
        )[1]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined_df = as_of_join(
            make_df(probes, "probe"), make_df(events, "id"), "key", "time", ["probe"]
        )
    expected = [(n, find_latest_event_id(key, time)) for n, key, time in probes]
    assert_same_rows(joined_df.select("probe", "event.id"), expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-rng.randrange(8)),
        lambda rng: 10**12 + Decimal(rng.randrange(10**6)).scaleb(-12),
        lambda rng: 10**12 + Decimal(2 ** rng.randrange(60)).scaleb(-12),
        lambda rng: rng.choice([None, Decimal(0), Decimal(rng.randrange(50))]),
    ],
    ids=[
        "wide",
        "closer than doubles can tell",
        "clustered at every depth",
        "ties and nulls",
    ],
)
def test_exact_quantiles_of_decimals(spark, draw):
    rng = random.Random(2)
    values = [draw(rng) for _ in range(3002)]
    df = table(spark, [(value,) for value in values], "v decimal(38,12)")
    assert exact_quantiles(df, {"v": QUANTILE_LEVELS})["v"] == [
        quantile(values, p) for p in QUANTILE_LEVELS
    ]


def test_exact_quantiles_of_multiple_columns(spark):
    rows = [(2**62 + n * n, 7 if n == 0 else None, None) for n in range(100)]
    df = table(spark, rows, "huge bigint, single int, empty int")
    assert exact_quantiles(df, dict.fromkeys(df.columns, QUANTILE_LEVELS)) == {
        "huge": [
            quantile([row[0] for row in rows], level) for level in QUANTILE_LEVELS
        ],
        "single": [7] * len(QUANTILE_LEVELS),
        "empty": [],
    }


@pytest.mark.parametrize(
    ("values", "median"),
    [([1, 2], 1), ([-1, -2], -1), ([-(2**31), 2**31 - 1], 0), ([None], None)],
)
def test_integer_median_truncates_toward_zero(spark, values, median):
    assert (
        integer_median(table(spark, [(value,) for value in values], "v int"), "v")
        == median
    )


def test_running_sums_across_many_partitions(spark):
    rng = random.Random(3)
    rows = [(n, rng.choice([0, 0, rng.randrange(-50, 500)])) for n in range(2000)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = table(spark, rows, "id bigint, v bigint")
        sums = {"n": F.lit(1), "sum": F.col("v")}
        actual = running_sums(df, [F.desc("v"), "id"], sums)
    rows.sort(key=lambda row: (-row[1], row[0]))
    cumulative = list(itertools.accumulate(value for _, value in rows))
    expected = [
        (*row, n + 1, cumulative[n], 2000, cumulative[-1]) for n, row in enumerate(rows)
    ]
    assert_same_rows(actual, expected)


def test_connected_components_of_chain_star_and_cycle(spark, without_broadcasts):
    chain = random.Random(4).sample(range(-150, 150), 300)
    star = range(1000, 1200)
    cycle = [2001, 2003, 2002, 2000]
    edges = [
        *itertools.pairwise(chain),
        *[(1100, node) for node in star],
        *itertools.pairwise([*cycle, cycle[0], cycle[1]]),
    ]
    expected = [
        (n, min(nodes))
        for nodes in (chain, star, cycle)
        for n in nodes
        if n != min(nodes)
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "a bigint, b bigint")), expected
    )


def test_within_one_edit_matches_brute_force(spark):
    rng = random.Random(5)
    texts = {
        "".join(letters)
        for n in range(4)
        for letters in itertools.product("aé😀", repeat=n)
    }
    for length in (23, 24, 25, 70):
        base = "".join(rng.choices("aé😀", k=length))
        for pos in range(0, length + 1, 1 + length // 30):
            edited = (
                base[:pos] + rng.choice(["", "x", "é"]) + base[pos + rng.randrange(2) :]
            )
            texts |= {base, edited}
    df = table(
        spark, [("here", text) for text in [*texts, None]], "city string, name string"
    )
    other_city_df = df.withColumn("city", F.lit("there"))

    candidates = [(a, b) for a in texts for b in texts if abs(len(a) - len(b)) <= 1]
    expected = [
        ("here", a, b, edits)
        for a, b in candidates
        if (edits := edit_distance(a, b)) <= 1
    ]
    assert_same_rows(
        within_one_edit(df, df.union(other_city_df), "name", ["city"]), expected
    )
