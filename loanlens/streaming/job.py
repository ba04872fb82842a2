"""Shared infrastructure for streaming jobs: table storage, checkpoints, and starting and resuming queries."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanlens.sources.keyed_table import KeyedTable
from loanlens.workspace import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    find_paths,
    is_local,
    get_folder_size,
)

# Records can be redelivered at any time, so deduplication state is never evicted. RocksDB keeps it off-heap,
# and disabling row count tracking saves a lookup per write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Maximum directory size and target file size for batch compaction.
MERGED_FOLDER_BYTES = 4 << 30
MERGED_FILE_BYTES = 128 << 20

# Prevents queries that start concurrently from mistaking each other's temporary config for the caller's.
_QUERY_START_LOCK = threading.Lock()


class StreamingJob(ABC):
    """Base class for jobs that maintain tables in ``folder`` from a stream.

    On restart, Spark replays the unfinished micro-batch with the same ID and rows. ``apply_batch`` must be
    idempotent: a retry leaves completed work unchanged and finishes the rest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply_batch)
        )
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local(self.spark):
            # Stateful partitions are never coalesced, so one machine would otherwise open 200 state stores per batch.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _QUERY_START_LOCK, _temporary_conf_defaults(stream.sparkSession, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


class AccountsJob(StreamingJob):
    """Base class for jobs that look up a book's valid facilities in their own stored copy of the accounts."""

    def __init__(self, spark: SparkSession, folder: str, accounts_df: DataFrame):
        super().__init__(spark, folder)
        self.accounts = KeyedTable(spark, f"{folder}/accounts", ["facility_id"])
        self._unstored_accounts: DataFrame | None = accounts_df

    def store_accounts(self) -> None:
        """Copy the accounts into the job's directory, once per instance."""
        if self._unstored_accounts is not None:
            self.accounts.replace(self._unstored_accounts)
            self._unstored_accounts = None

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        self.store_accounts()
        return super().start(stream, **trigger)


class BatchLog:
    """An append-only Parquet table with one directory per batch. A retried batch overwrites its own directory.

    To limit the number of small files, every ``merge_after`` small batches are compacted into one directory under
    ``{path}_merged``, every ``merge_after`` of those are compacted again, and so on. A compacted directory is visible
    only once Spark writes its ``_SUCCESS`` marker. Retention policies may delete ``superseded_folders``; after that,
    only ``read`` returns the complete table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge_after: int = 24
    ):
        if merge_after < 2:
            raise ValueError("it takes at least two batches to merge")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge_after = merge_after

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        batch_dir = f"{self.path}/batch_id={batch_id}"
        df.select(self.schema.names).write.parquet(batch_dir, mode="overwrite")
        # Compact only earlier batches, which are final. The current batch may still be retried.
        num_batches = self.merge_after
        while batch_id and batch_id % num_batches == 0:
            self._merge(range(batch_id - num_batches, batch_id))
            num_batches *= self.merge_after
        return self._scan([batch_dir])

    def read(self) -> DataFrame:
        return self._scan(list(self._live_folders().values()))

    def superseded_folders(self) -> list[str]:
        """Return the directories that new reads no longer need."""
        folders = self._folders()
        return sorted(
            folders[batch_ids]
            for batch_ids in folders.keys() - _get_outermost_ranges(folders)
        )

    def _merge(self, batch_ids: range) -> None:
        folders = [
            folder
            for id_range, folder in self._live_folders().items()
            if id_range.start in batch_ids
        ]
        total_bytes = sum(get_folder_size(self.spark, folder) for folder in folders)
        if len(folders) > 1 and total_bytes <= MERGED_FOLDER_BYTES:
            writer = (
                self._scan(folders)
                .coalesce(total_bytes // MERGED_FILE_BYTES + 1)
                .write.options(**SUCCESS_MARKER_OPTIONS)
            )
            writer.parquet(
                f"{self.path}_merged/batches={batch_ids[0]}-{batch_ids[-1]}",
                mode="overwrite",
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _live_folders(self) -> dict[range, str]:
        folders = self._folders()
        return {
            batch_ids: folders[batch_ids]
            for batch_ids in _get_outermost_ranges(folders)
        }

    def _folders(self) -> dict[range, str]:
        """Map each range of batch IDs to the directory that contains it."""
        markers = find_paths(
            self.spark, f"{self.path}_merged/batches=*/{SUCCESS_MARKER}"
        )
        folders = find_paths(self.spark, f"{self.path}/batch_id=*") + [
            marker.rpartition("/")[0] for marker in markers
        ]
        id_bounds = [folder.rpartition("=")[2].split("-") for folder in folders]
        return {
            range(int(bounds[0]), int(bounds[-1]) + 1): folder
            for bounds, folder in zip(id_bounds, folders)
        }


def _get_outermost_ranges(ranges: Iterable[range]) -> list[range]:
    """Return the ranges not contained in any other, in ascending order. Ranges must be nested or disjoint."""
    outermost = []
    for candidate in sorted(ranges, key=lambda ids: (ids.start, -ids.stop)):
        if not outermost or candidate.start >= outermost[-1].stop:
            outermost.append(candidate)
    return outermost


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys.

    A query copies the session config at startup, so the defaults can be removed from the caller's session afterwards.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
