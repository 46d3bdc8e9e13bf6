"""Storage for job outputs: named Parquet tables under one output directory.

An overwritten table is stored directly in ``<table>``, where any tool can read it. New data is
written to a staging directory and then moved into place, so an interrupted job does not lose
the previous data. Previous versions are archived under ``_history``.

An upserted table is a series of ``<table>/v<number>`` directories, each of which becomes visible
only once its commit file has been written. Read it with :meth:`Store.read`.

Nothing is deleted; :meth:`Store.superseded` lists the paths a retention policy can remove.
Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources.files import Location
from tillwise.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
HISTORY = "_history"
# Compact an upserted table once it consists of this many versions.
COMPACT_AT = 16


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its versions (oldest first), schema and writer metadata (``note``).

    Only upserted tables have ``keys``.
    """

    versions: list[str]
    schema: dict
    keys: list[str]
    note: dict


class Store:
    """Manages the tables under ``folder``, or temporary, application-scoped tables if omitted.

    ``stamp`` is the default commit metadata for writes that don't supply their own.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, stamp: dict | None = None
    ):
        self.spark = spark
        self.stamp = stamp or {}
        self.root = Location(spark, folder or create_scratch_folder(spark, "output"))

    def replace(self, name: str, df: DataFrame, note: dict | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        path = self.replace_files(name, df.write.parquet, df.schema, note)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_files(
        self,
        name: str,
        write: Callable[[str], None],
        schema: StructType,
        note: dict | None = None,
    ) -> str:
        """Call ``write`` on a staging directory, move it into place and return the table path."""
        target = self.root / name
        previous = self._commit_in(name)
        if previous is None and target.exists():
            raise FileExistsError(
                f"{target.path} is not a table that this store may replace"
            )
        history = f"{HISTORY}/{name}"
        version = _next_version(
            [*self._versions(history), *(previous.versions if previous else [])]
        )
        staging = self.root / f"{history}/{version}"
        write(staging.path)
        self._commit(
            staging, Commit([version], schema.jsonValue(), [], note or self.stamp)
        )
        if previous:
            target.move_to(self.root / f"{history}/{previous.versions[0]}")
        staging.move_to(target)
        log.info("stored %s", target.path)
        return target.path

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        note: dict | None = None,
    ) -> DataFrame:
        """Upsert ``changes`` by ``keys``, writing and returning only those rows."""
        return self.upsert_onto(self.commit(name), name, changes, keys, note)

    def upsert_onto(
        self,
        base: Commit | None,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        note: dict | None = None,
    ) -> DataFrame:
        """Upsert onto the ``base`` snapshot (an empty table if None), ignoring later commits."""
        if base and not base.keys:
            raise ValueError(f"{name} is replaced as a whole, and takes no upserts")
        if base and len(base.versions) >= COMPACT_AT:
            base = self._compact(name, base)
        commit = self._add_version(
            name, changes, base.versions if base else [], keys, note
        )
        return self._rows(name, commit, commit.versions[-1:])

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        commit = self.commit(name, version)
        if commit is None:
            raise FileNotFoundError(
                f"no finished table {name!r} under {self.root.path}"
            )
        return self._rows(name, commit, commit.versions if commit.keys else [""])

    def read_or_create(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        """Read an upserted table, creating an empty one if it doesn't exist."""
        if self.exists(name):
            return self.read(name)
        return self.upsert(name, self.spark.createDataFrame([], schema), keys)

    def exists(self, name: str) -> bool:
        return self.commit(name) is not None

    def note(self, name: str) -> dict:
        """Return the latest commit's metadata, such as the writer's progress."""
        commit = self.commit(name)
        return commit.note if commit else {}

    def commit(self, name: str, version: str | None = None) -> Commit | None:
        """Return the commit for ``version`` (the latest by default), or None if there is none."""
        candidates = [version] if version else reversed(self._versions(name) or [""])
        return next(
            filter(None, (self._commit_in(f"{name}/{v}") for v in candidates)), None
        )

    def superseded(self, name: str) -> list[str]:
        """List the paths of replaced or aborted writes that the latest commit doesn't reference."""
        commit = self.commit(name)
        if commit is None:
            return []
        folder = name if commit.keys else f"{HISTORY}/{name}"
        return [
            f"{self.root.path}/{folder}/{version}"
            for version in self._versions(folder)
            if version < commit.versions[-1] and version not in commit.versions
        ]

    def _versions(self, folder: str) -> list[str]:
        return (self.root / folder).children("v" + "[0-9]" * 8)

    def _commit_in(self, folder: str) -> Commit | None:
        file = self.root / f"{folder}/{COMMIT_FILE}"
        return Commit(**json.loads(file.read_text())) if file.exists() else None

    @staticmethod
    def _commit(folder: Location, commit: Commit) -> None:
        (folder / COMMIT_FILE).publish_text(json.dumps(asdict(commit)))

    def _add_version(
        self,
        name: str,
        df: DataFrame,
        base: list[str],
        keys: Sequence[str],
        note: dict | None,
    ) -> Commit:
        version = _next_version(self._versions(name))
        folder = self.root / f"{name}/{version}"
        df.write.parquet(folder.path)
        commit = Commit(
            [*base, version], df.schema.jsonValue(), list(keys), note or self.stamp
        )
        self._commit(folder, commit)
        log.info("stored %s", folder.path)
        return commit

    def _compact(self, name: str, commit: Commit) -> Commit:
        """Merge versions, starting at the oldest that is no larger than all later ones combined.

        A large base is therefore rewritten only once as many bytes of changes have accumulated.
        """
        sizes = [
            (self.root / f"{name}/{version}").size() for version in commit.versions
        ]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = next(candidates, len(sizes) - 2)
        merged = self._rows(name, commit, commit.versions[start:])
        return self._add_version(
            name, merged, commit.versions[:start], commit.keys, commit.note
        )

    def _rows(self, name: str, commit: Commit, versions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        base, *deltas = [
            reader.parquet(f"{self.root.path}/{name}/{v}") for v in versions
        ]
        if not deltas:
            return base
        # Only the deltas are shuffled. While they are small, a broadcast join filters the base.
        changed_keys = reduce(
            DataFrame.union, [delta.select(*commit.keys) for delta in deltas]
        )
        join_condition = [
            base[key].eqNullSafe(changed_keys[key]) for key in commit.keys
        ]
        unchanged = base.join(changed_keys, join_condition, "left_anti")
        return unchanged.unionByName(_latest_rows_by_key(deltas, commit.keys))


def _next_version(versions: Sequence[str]) -> str:
    return f"v{max((int(version[1:]) for version in versions), default=0) + 1:08d}"


def _latest_rows_by_key(deltas: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, given ``deltas`` ordered oldest first."""
    if len(deltas) == 1:
        return deltas[0]
    versioned = [
        delta.withColumn("_version", F.lit(i)) for i, delta in enumerate(deltas)
    ]
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("_version"))
    return (
        reduce(DataFrame.unionByName, versioned)
        .withColumn("_age", F.row_number().over(newest_first))
        .where(F.col("_age") == 1)
        .drop("_version", "_age")
    )
