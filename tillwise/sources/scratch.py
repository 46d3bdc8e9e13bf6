"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.files import TemporaryFolder

# Backing directory of each scratch table created by this process.
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), label).path


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    Unlike a cache, the table survives executor loss, supports column pruning in downstream
    reads and provides accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.mode("append").parquet(scratch_dir.path)
    materialized_df = spark.read.schema(frame.schema).parquet(scratch_dir.path)
    _folders[materialized_df] = scratch_dir
    return materialized_df


def replace_scratch_table(
    previous_df: DataFrame, next_df: DataFrame, label: str
) -> DataFrame:
    """Materialize the next iteration's state and delete the previous scratch table."""
    materialized_df = materialize(next_df, label)
    _folders.pop(previous_df).remove()
    return materialized_df


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame of literals, such as model weights, with a ``schema`` like "a: int".

    Unlike ``createDataFrame``, this needs no Python workers and produces a single partition.
    """
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    struct_array = F.array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(struct_array))
