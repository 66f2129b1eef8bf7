"""Parquet tables written in numbered batches, safe to interrupt and retry at any point.

Batch ``n`` is stored in ``batch=n`` and is committed once Spark writes its ``_SUCCESS`` marker.
Committed batches are immutable, so an interrupted write cannot corrupt existing rows, retries
are idempotent, and write cost scales with the batch size rather than the table size.
"""

import logging
import re
from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.joins import semi_join
from tillroll.session import session_defaults
from tillroll.sources.filesystem import Folder

logger = logging.getLogger(__name__)

BATCH_COLUMN = "batch"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Without a cap, highly compressible data would end up in one file read by a single task.
_ROWS_PER_FILE = 500_000

MergeFunction = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        divided_by: Sequence[str] = (),
    ):
        self.schema = schema
        self._spark = spark
        self._folder = Folder(spark, path)
        self._divided_by = list(divided_by)
        self._written_here: set[int] = set()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Cast ``df`` to the table schema and write the batch, unless it is already committed."""
        if self._folder.find(f"{BATCH_COLUMN}={batch_id}/_SUCCESS"):
            return
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self._divided_by:
            # Rebalance to avoid one file per task in every partition. Spark splits large partitions.
            df = df.hint("rebalance", *self._divided_by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .option("maxRecordsPerFile", _ROWS_PER_FILE)
            .partitionBy(self._divided_by)
            .parquet(self._path_of(batch_id))
        )
        self._written_here.add(batch_id)
        logger.info("stored %s", self._path_of(batch_id))

    def batches(self, after: int = -1) -> list[int]:
        """Return the committed batch IDs greater than ``after``, in ascending order."""
        markers = self._folder.find(f"{BATCH_COLUMN}=*/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[0].removeprefix(f"{BATCH_COLUMN}="))
            for marker in markers
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id > after)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return max(self.batches(), default=-1)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_batches(self.batches()).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_ids:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        # By default Spark starts one task per partition directory just to list its files.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        with session_defaults(self._spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return reader.parquet(*map(self._path_of, batch_ids)).select(schema.names)

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            Folder(self._spark, self._path_of(batch_id)).size()
            for batch_id in batch_ids
        )

    def discard_own(self, batch_ids: Sequence[int]) -> None:
        """Delete the given batches if this instance wrote them, keeping those from other runs."""
        for batch_id in self._written_here.intersection(batch_ids):
            Folder(self._spark, self._path_of(batch_id)).remove()
            self._written_here.remove(batch_id)

    def _path_of(self, batch_id: int) -> str:
        return f"{self._folder.path}/{BATCH_COLUMN}={batch_id}"


class UpsertTable:
    """A merge-on-read table backed by an append-only change log.

    ``merge`` reduces consecutive batches to the current rows, and must give the same result
    whether applied once or incrementally. Every ``compact_every`` batches, the changes are
    compacted into a *layer*, along with preceding layers that are not much larger. Small updates
    therefore never rewrite a large table, and the layer count grows logarithmically with its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: MergeFunction,
        compact_every: int = 16,
    ):
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._layers = Folder(spark, f"{path}/layers")
        self._layers_after = cache(
            lambda n: AppendTable(spark, f"{path}/layers/after={n}", schema)
        )
        self._merge = merge
        self._compact_every = compact_every
        self._superseded: list[_Part] = []

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` as the given batch, unless it or a later batch is already committed."""
        if batch_id <= self.last_batch():
            return
        self._changes.append(df, batch_id)
        parts = self._parts()
        if len(parts[0].batches) >= self._compact_every:
            self._compact(parts, batch_id)

    def last_batch(self) -> int:
        """Return the latest upserted batch ID, or -1 for a new table."""
        return self._changes.last_batch()

    def last_change(self) -> DataFrame:
        """Read the latest batch without merging it."""
        return self._changes.read_batches(self._changes.batches()[-1:]).drop(
            BATCH_COLUMN
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering to ``keys`` before merging."""
        return self._merged(self._parts(), keys)

    def read_unmerged(self) -> DataFrame:
        """Read the rows that ``read`` would merge, for callers that do their own aggregation."""
        return _read_parts(self._parts()).drop(BATCH_COLUMN)

    def _parts(self) -> list["_Part"]:
        """Return the active parts, newest first: uncompacted changes, then compacted layers."""
        bounds = (
            re.findall(r"-?\d+", m)
            for m in self._layers.find(f"after=*/{BATCH_COLUMN}=*/_SUCCESS")
        )
        lower_bounds = {int(last_id): int(after) for after, last_id in bounds}
        after = max(lower_bounds, default=-1)
        parts = [_Part(self._changes, self._changes.batches(after), after)]
        while (last_id := after) in lower_bounds:
            after = lower_bounds[last_id]
            parts.append(_Part(self._layers_after(after), [last_id], after))
        return parts

    def _compact(self, parts: list["_Part"], batch_id: int) -> None:
        sizes = [part.table.size(part.batches) for part in parts]
        count = 1
        while count < len(parts) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        self._layers_after(parts[count - 1].after).append(
            self._merged(parts[:count]), batch_id
        )
        # Retain the new layer's inputs until the next compaction for in-flight readers.
        for part in self._superseded:
            part.table.discard_own(part.batches)
        self._superseded = parts[:count]

    def _merged(self, parts: list["_Part"], keys: DataFrame | None = None) -> DataFrame:
        df = _read_parts(parts)
        if keys is not None:
            df = semi_join(df, keys)
        return self._merge(df).select(self._changes.schema.names)


class _Part(NamedTuple):
    """Stored batches covering the upserts from ``after`` (exclusive) through ``batches[-1]``."""

    table: AppendTable
    batches: list[int]
    after: int


def _read_parts(parts: Sequence[_Part]) -> DataFrame:
    return reduce(
        DataFrame.union, (part.table.read_batches(part.batches) for part in parts)
    )


def latest_per_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(F.max_by(values, BATCH_COLUMN).alias("row"))
            .select(*keys, "row.*")
        )

    return merge


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return spark.createDataFrame([], schema).limit(0)
