"""Shared batch job utilities: output freshness checks and run metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop, StoredShop
from tillwise.functions.money import AMOUNT_TYPE, total
from tillwise.recommend.similarity import purchase_history
from tillwise.session import concurrently, sparing_disk
from tillwise.sources.schemas import RAW_SOURCES
from tillwise.sources.store import Store


@dataclass(frozen=True)
class Step:
    """A pipeline step and the tables it writes."""

    outputs: tuple[str, ...]
    work: Callable[[Run], object]

    @classmethod
    def table(cls, name: str, build_df: Callable[[Run], DataFrame]) -> Step:
        """Create a step that writes one DataFrame to the named table."""
        return cls((name,), lambda run: run.store.replace(name, build_df(run)))


class Run:
    """A single job run from an input directory to an output directory.

    Fails before writing anything if a source is unusable. Every table is tagged with a
    fingerprint of the input files, which later runs use to check whether it is up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        sources: Iterable[str] = RAW_SOURCES,
    ):
        self.spark = spark
        self.shop = Shop(spark, data_dir)
        self.raw = self.shop.raw
        self.inputs = self.raw.fingerprint(sources)
        self.store = Store(spark, output_dir, stamp={"inputs": self.inputs})
        self.stored = StoredShop(data_dir, self.store)
        self._history: DataFrame | None = None
        self._history_lock = Lock()

    @property
    def history(self) -> DataFrame:
        """Purchase history from the stored sales, built once and shared across steps."""
        with self._history_lock:
            if self._history is None:
                self._history = purchase_history(self.stored)
        return self._history

    def perform(self, steps: Iterable[Step], resume: bool) -> None:
        """Run independent steps concurrently; with ``resume``, skip those that are up to date."""
        pending = [
            step
            for step in steps
            if not (resume and all(map(self._is_current, step.outputs)))
        ]
        with sparing_disk(self.spark):
            concurrently(self.spark, *[partial(step.work, self) for step in pending])

    def _is_current(self, table: str) -> bool:
        stored_inputs = self.store.note(table).get("inputs", {})
        common_sources = stored_inputs.keys() & self.inputs.keys()
        return bool(common_sources) and all(
            stored_inputs[name] == self.inputs[name] for name in common_sources
        )


def table_sizes(store: Store, table_names: Iterable[str]) -> DataFrame:
    """Return ``dataset``, ``row_count`` and ``column_count`` for each stored table."""
    tables = {name: store.read(name) for name in table_names}
    size_dfs = [
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, size_dfs)


def control_totals(
    store: Store, control_columns: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each stored table's row count and control column sum, for reconciliation."""
    total_dfs = [
        store.read(name).agg(
            F.lit(name).alias(label_col),
            F.count("*").alias("row_count"),
            total(F.col(column).cast(AMOUNT_TYPE))
            .cast("double")
            .alias("control_total"),
        )
        for name, column in control_columns.items()
    ]
    return reduce(DataFrame.union, total_dfs)


def build_metrics(sizes_df: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Build (metric, metric_value) rows from :func:`table_sizes` and single-row DataFrames."""
    row_counts_df = sizes_df.select(
        F.concat("dataset", F.lit("_rows")).alias("metric"),
        F.col("row_count").cast("double").alias("metric_value"),
    )
    unpivoted_dfs = [
        df.unpivot([], df.columns, "metric", "metric_value") for df in metric_dfs
    ]
    return reduce(DataFrame.union, unpivoted_dfs, row_counts_df)
