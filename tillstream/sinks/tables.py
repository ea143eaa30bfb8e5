"""Parquet tables with atomic, idempotent batch writes.

Each batch is a ``batch=N`` directory committed by a rename. A failed write therefore changes
nothing, duplicate batches are detected, and a retry can read the snapshot from before its batch.
A table supports one writer at a time and, like a streaming checkpoint, requires atomic renames.

Tables used for lookups have a clustering key, ``place``: an integer derived from the record key
that generally increases across batches, such as a time bucket or a serial number. Files are sorted
by it, and a compacted copy is written every 8, 64, 512 ... batches. A lookup then opens few files
and reads only the Parquet pages for the requested key ranges, however long the history is.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, rank
from pyspark.sql.types import StructType

from tillstream import fs
from tillstream.operators.joins import Lookup
from tillstream.operators.ranges import covering_ranges, overlaps_any
from tillstream.schemas import BOOLEAN, LONG, extend
from tillstream.sinks.files import write_atomically

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class AppendTable:
    """An append-only table. Any Parquet reader can read its batch directories directly.

    ``condense`` is an optional transform that drops obsolete rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        place: Column | None = None,
        merge_every: int = 8,
        condense: Transform | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.place = None if place is None else coalesce(place.cast("bigint"), lit(0))
        self.merge_every = merge_every
        self.condense = condense

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = fs.list_dir(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def merged_runs(self) -> list[tuple[int, int]]:
        """Return the first and last batch ID of each compacted range."""
        names = fs.list_dir(self.spark, f"{self.path}/_merged")
        return sorted(
            tuple(map(int, name.split("to"))) for name in names if name[0] != "_"
        )

    def has_batch(self, batch_id: int) -> bool:
        return fs.exists(self.spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. New batch IDs must be increasing."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            logger.info("batch %d is already in %s", batch_id, self.path)
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {committed_ids[-1]} of {self.path}"
            )
        df = df.select(*self.schema.names).to(self.schema)
        if self.place is not None:
            df = df.withColumn("place", self.place).sortWithinPartitions("place")
        self._write(df, self._folder(batch_id))
        logger.info("wrote batch %d to %s", batch_id, self.path)
        if self.place is not None or self.condense:
            self._merge_last([*committed_ids, batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batches(before)).select(*self.schema.names)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match a row of ``keys`` on all of its columns."""
        batch_ids = self.batches(before)
        df = self.read_batches(batch_ids)
        return (self.matching(df, keys) if batch_ids else df).select(*self.schema.names)

    def matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter :meth:`read_batches` output by ``keys``, which needs the columns ``place`` uses."""
        key_lookup = Lookup.of(keys.distinct())
        if self.place is not None:
            ranges = covering_ranges(key_lookup.rows, self.place)
            df = df.where(overlaps_any(ranges, "place", "place"))
        return key_lookup.prune(df)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_batches([batch_id]).select(*self.schema.names)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read consecutive batches, including the ``place`` and ``batch`` columns."""
        range_ends = {
            first: last for first, last in self.merged_runs() if last in batch_ids
        }
        batch_dirs, compacted_dirs, end_id = [], [], None
        for batch_id in batch_ids:
            if end_id is not None and batch_id <= end_id:
                continue
            end_id = range_ends.get(batch_id, batch_id)
            (batch_dirs if end_id == batch_id else compacted_dirs).append(
                self._folder(batch_id, end_id)
            )

        schema = extend(self.schema, place=LONG, batch=LONG)
        if batch_dirs:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*batch_dirs)
            )
        else:
            df = self.spark.createDataFrame([], schema).limit(0)
        return (
            df.unionByName(self.spark.read.schema(schema).parquet(*compacted_dirs))
            if compacted_dirs
            else df
        )

    def _merge_last(self, batch_ids: list[int]) -> None:
        num_batches = 1
        while len(batch_ids) % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        if num_batches > 1:
            df = self.read_batches(batch_ids[-num_batches:])
            df = self.condense(df) if self.condense else df
            df = df if self.place is None else df.orderBy("place")
            self._write(df, self._folder(batch_ids[-num_batches], batch_ids[-1]))

    def _write(self, df: DataFrame, path: str) -> None:
        write_atomically(df, path, {} if self.place is None else _SMALL_PAGE_OPTIONS)

    def _folder(self, first_id: int, last_id: int | None = None) -> str:
        if last_id in (None, first_id):
            return f"{self.path}/batch={first_id}"
        return f"{self.path}/_merged/{first_id}to{last_id}"


class KeyedTable:
    """A merge-on-read table in which a batch replaces or deletes all rows for the keys it contains.

    A batch writes only its own rows, regardless of table size, and readers resolve each key to
    the latest batch that contains it. Compaction keeps only that version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        place: Column | None = None,
        merge_every: int = 8,
    ):
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        changelog_schema = extend(schema, is_deleted=BOOLEAN)
        self.changes = AppendTable(
            spark,
            f"{path}/changes",
            changelog_schema,
            place,
            merge_every,
            self._last_versions,
        )

    def has_batch(self, batch_id: int) -> bool:
        return self.changes.has_batch(batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int, delete_when: Column | None = None
    ) -> None:
        """Upsert a batch idempotently. Rows matching ``delete_when`` are written as tombstones."""
        is_deleted = lit(False) if delete_when is None else delete_when
        self.changes.append(df.withColumn("is_deleted", is_deleted), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        return self.read_part(lambda df: df, before)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` matching ``keys``, which has some or all key columns."""
        return self.read_part(lambda df: self.changes.matching(df, keys), before)

    def read_part(self, prefilter: Transform, before: int | None = None) -> DataFrame:
        """Read the table, filtering rows before resolving versions to reduce the shuffle.

        If ``prefilter`` keeps a version of a key, it must also keep all later versions.
        """
        batch_ids = self.changes.batches(before)
        df = self.changes.read_batches(batch_ids)
        if batch_ids:
            df = prefilter(df)
        if len(batch_ids) > 1:
            df = self._last_versions(df)
        return df.where(~col("is_deleted")).select(*self.schema.names)

    def _last_versions(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return df.withColumn("_age", version_rank).where(col("_age") == 1).drop("_age")
