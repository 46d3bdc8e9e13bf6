from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    documents,
    sort_rows,
    generate_prose,
)
from tests.support import settings, table
from tillwise.llm.packing import optimal_bucket_bounds, pack_batches, pack_documents
from tillwise.llm.tokens import count_tokens

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def compute_total_padding(histogram, bounds) -> int:
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
@example_settings(deadline=None, database=None)
def test_bucket_bounds_minimise_padding(histogram, buckets):
    *shorter_lengths, longest = sorted(histogram)
    candidates = itertools.combinations(
        shorter_lengths, min(buckets - 1, len(shorter_lengths))
    )
    bounds = optimal_bucket_bounds(histogram, buckets)
    assert len(bounds) <= buckets
    assert compute_total_padding(histogram, bounds) == min(
        compute_total_padding(histogram, [*c, longest]) for c in candidates
    )


def test_ties_resolve_to_lower_bound():
    assert optimal_bucket_bounds({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_every_token_is_packed_once_into_full_batches(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 300) for _ in range(200)] + [17] * 150 + [64, 128, 20_000]
    lengths_df = table(spark, list(enumerate(sizes)), LENGTHS_SCHEMA).withColumn(
        "bucket", F.lit("x")
    )
    rows = pack_batches(
        lengths_df, max_length=64, buckets=4, batch_tokens=500
    ).collect()

    expected = [
        (doc_id, offset, min(64, size - offset))
        for doc_id, size in enumerate(sizes)
        for offset in range(0, size, 64)
    ]
    assert sorted(row[:3] for row in rows) == expected
    bounds = optimal_bucket_bounds(Counter(row.n_tokens for row in rows), 4)
    batches = defaultdict(list)
    for row in rows:
        tightest_bound = min(bound for bound in bounds if bound >= row.n_tokens)
        assert row.padded_length == bounds[row.bucket] == tightest_bound
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    last_batch_ids = {
        padded_length: batch_id for batch_id, padded_length in sorted(batches)
    }
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 500
        )
        assert (
            len(slots) == 500 // padded_length
            or batch_id == last_batch_ids[padded_length]
        )

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_plan = pack_batches(
            lengths_df.repartition(5), max_length=64, buckets=4, batch_tokens=500
        )
        assert sorted(repartitioned_plan.collect()) == sorted(rows)


def test_written_batches_match_plan_and_are_not_split_across_files(spark, tmp_path):
    docs = documents(
        spark,
        [
            *[(n, generate_prose(n, n)) for n in range(80)],
            *EDGE_CASE_ROWS,
            *NON_UNIQUE_ID_ROWS,
        ],
    )
    packing_options = {"max_length": 64, "buckets": 4, "batch_tokens": 500}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pack_documents(docs, pad_id=-1, **packing_options).write.parquet(
            str(tmp_path / "batches")
        )
    rows_by_file = [
        pq.read_table(file).to_pylist() for file in tmp_path.glob("batches/part-*")
    ]
    rows = list(itertools.chain(*rows_by_file))

    plan = pack_batches(count_tokens(docs), **packing_options).where("n_tokens > 0")
    assert sort_rows(map(itemgetter(*plan.columns), rows)) == sort_rows(plan.collect())
    for row in rows:
        is_padding = [
            position >= row["n_tokens"] for position in range(row["padded_length"])
        ]
        assert [token == -1 for token in row["token_ids"]] == is_padding
    by_batch = (
        itertools.groupby(file, itemgetter("batch_id")) for file in rows_by_file
    )
    runs = [[row["slot"] for row in run] for _, run in itertools.chain(*by_batch)]
    assert len(rows_by_file) > 1 and len(runs) == len({row["batch_id"] for row in rows})
    assert all(slots == list(range(len(slots))) for slots in runs)


def test_edge_case_lengths_and_ids(spark):
    lengths_df = table(
        spark, [(1, 0), (2, None), (3, -5), (4, 3), (4, 3), (None, 3)], LENGTHS_SCHEMA
    )
    rows = sort_rows(pack_batches(lengths_df).collect())
    assert rows[:3] == [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)]
    assert [row[:6] for row in rows[3:]] == [
        (doc_id, 0, 3, 0, 3, 0) for doc_id in (4, 4, None)
    ]
    assert sorted(row[6] for row in rows[3:]) == [0, 1, 2]


def test_accepts_empty_table_and_rejects_insufficient_token_budget(spark):
    assert pack_batches(table(spark, [], LENGTHS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="room"):
        pack_batches(table(spark, [], LENGTHS_SCHEMA), max_length=100, batch_tokens=99)
