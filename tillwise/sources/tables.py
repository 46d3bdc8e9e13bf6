"""Read the raw source tables in an input directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.functions.money import finite_or_null
from tillwise.sources.files import Location
from tillwise.sources.schemas import RAW_SOURCES, SCHEMAS, to_ddl
from tillwise.sources.store import Store

# (path, modification time) of the sources whose columns this process has already validated.
_verified: set[tuple[str, int]] = set()
# A sentinel for each declared type, outside the min/max range of nearly any real file.
_SENTINEL_LITERALS = {
    "bigint": "-9223372036854775801L",
    "int": "-2147483641",
    "double": "-1.7e308D",
    "string": "'\U0010fffd'",
    "date": "DATE '9999-12-27'",
}


class SourceError(Exception):
    """An input is missing or lacks a declared column."""


def file_stream_options(batch_bytes: int) -> dict[str, object]:
    """Return file source options for micro-batches of about ``batch_bytes``.

    Overrides ``maxFileAge``, whose default skips files more than a week older than the newest.
    """
    return {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}


class Sources:
    """Gives ``sources["products"]`` for ``<data_dir>/products.parquet``, a file or a folder.

    Values arrive as stored, except that NaN and infinite doubles are read as null.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read.schema(to_ddl(SCHEMAS[name]))
            self._frames[name] = _nullify_non_finite(
                reader.parquet(self._locate(name).path), name
            )
        return self._frames[name]

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read the source as a file stream with about ``batch_bytes`` per micro-batch."""
        location = self._locate(name)
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = (
            location.path
            if location.is_folder()
            else f"{self.folder.path}/{{{name}.parquet}}"
        )
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        reader = reader.options(**file_stream_options(batch_bytes))
        return _nullify_non_finite(reader.parquet(path), name)

    def require(self, names: Iterable[str] = RAW_SOURCES) -> Sources:
        """Fail fast if any source is missing or lacks a declared column."""
        for name in names:
            self._locate(name)
        return self

    def register_views(self, names: Iterable[str] = RAW_SOURCES) -> Sources:
        """Register each source as a temporary view of the same name."""
        for name in names:
            self[name].createOrReplaceTempView(name)
        return self

    def fingerprint(self, names: Iterable[str] = RAW_SOURCES) -> dict[str, int | None]:
        """Hash each source's file paths, sizes and modification times without opening the files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = {name: reader.load(self._locate(name).path) for name in names}
        listings = [
            listing.withColumn("source", F.lit(name)) for name, listing in files.items()
        ]
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        digests = reduce(DataFrame.union, listings).groupBy("source").agg(digest)
        return {**dict.fromkeys(files), **dict(digests.collect())}

    def stamping_store(self, output_dir: str | None, *names: str) -> Store:
        """Return a store that records source fingerprints so later jobs can reuse its tables."""
        metadata = {"inputs": self.fingerprint(names)} if output_dir else None
        return Store(self.spark, output_dir, metadata)

    def changed_since(self, name: str, epoch_ms: int) -> DataFrame:
        """Return rows from files modified after ``epoch_ms``. Older files aren't opened."""
        modified_at = F.col("_metadata.file_modification_time")
        return self[name].where(modified_at > F.timestamp_millis(F.lit(epoch_ms)))

    def _locate(self, name: str) -> Location:
        location = self.folder / f"{name}.parquet"
        if not location.exists():
            raise SourceError(f"source {name} is missing: nothing at {location.path}")
        cache_key = (location.path, location.modified())
        if cache_key not in _verified:
            # A declared column missing from the files would silently be read as nulls.
            self._require_columns(name, location.path)
            if location.file_count() > 1:
                for (file,) in self._doubtful_files(name, location).toLocalIterator():
                    self._require_columns(name, unquote(file))
            _verified.add(cache_key)
        return location

    def _require_columns(self, name: str, path: str) -> None:
        """Check that a file has all declared columns. For a directory, only one file is checked."""
        try:
            actual_columns = {
                column.lower() for column in self.spark.read.parquet(path).columns
            }
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return  # Treat an empty directory as an empty source.
        if missing := [
            column for column in SCHEMAS[name] if column not in actual_columns
        ]:
            raise SourceError(
                f"source {name} lacks the columns {', '.join(missing)} in {path}"
            )

    def _doubtful_files(self, name: str, location: Location) -> DataFrame:
        """Find files that may be missing a column, using a distributed scan of Parquet footers.

        Missing columns default to a sentinel value, which the query filters on. Min/max
        statistics rule out the sentinel in complete files, so their rows aren't read.
        """
        sentinels = {
            column: _SENTINEL_LITERALS[dtype] for column, dtype in SCHEMAS[name].items()
        }
        fields = [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]}
            )
            for f in StructType.fromDDL(to_ddl(SCHEMAS[name]))
        ]
        has_sentinel = reduce(
            or_, [F.col(c) == F.expr(value) for c, value in sentinels.items()]
        )
        df = self.spark.read.schema(StructType(fields)).parquet(location.path)
        return df.where(has_sentinel).select("_metadata.file_path").distinct()


def _nullify_non_finite(df: DataFrame, name: str) -> DataFrame:
    double_columns = [
        column for column, dtype in SCHEMAS[name].items() if dtype == "double"
    ]
    return df.withColumns(
        {column: finite_or_null(F.col(column)) for column in double_columns}
    )


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Return row and null counts for each column of ``df``, computed in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("source_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def load_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, register and profile the six shop tables and two exports.

    Returns one row per source and column with its row and null counts. Raises
    :class:`SourceError`, naming the source, if one is missing or lacks a column.
    """
    sources = Sources(spark, data_dir).require().register_views()
    return reduce(
        DataFrame.union, [column_profile(name, sources[name]) for name in RAW_SOURCES]
    )
