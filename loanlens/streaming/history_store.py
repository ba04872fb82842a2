"""Store the clean history and upsert feed records into it. Shared by batch refreshes and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import feed
from loanlens.operators.dedup import get_latest_records_clustered
from loanlens.operators.history import STANDARD_LOOKBACK, get_recent_periods
from loanlens.operators.joins import BatchKeys
from loanlens.schemas import TRANSACTIONS
from loanlens.sources.keyed_table import KeyedTable


class HistoryStore:
    """Stores valid transactions, each with the version of the feed record that last updated it, if any.

    A record only replaces an older version of its period, so merges are idempotent. The output of
    ``feed.get_latest_valid_records`` can be merged in any order or batching, and an interrupted merge can be retried.
    """

    def __init__(self, table: KeyedTable):
        self.table = table

    def start_from(self, positions: DataFrame, valid_facilities_df: DataFrame) -> None:
        """Initialize the history with the positions of valid facilities, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(
                feed.with_null_version(
                    positions.join(valid_facilities_df, "facility_id", "left_semi")
                )
            )

    def unseen(self, updates_df: DataFrame) -> DataFrame:
        """Return the updates newer than the stored version of their period. Merging the rest would be a no-op."""
        return feed.filter_newer_records(updates_df, self._from_feed())

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the periods in ``updates_df`` into the history."""
        self.table.upsert(updates_df)

    def read(
        self, touched: BatchKeys | None = None, updates_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the merged history, optionally limited to the ``touched`` facilities.

        If given, ``updates_df`` is applied to the result without being written to the table.
        """
        if updates_df is None:
            return self.table.read(touched=touched).select(TRANSACTIONS.columns)
        versions_df = self.table.read_versions(touched).unionByName(updates_df)
        return get_latest_records_clustered(
            versions_df, TRANSACTIONS.key, feed.VERSION_COLUMNS
        ).select(TRANSACTIONS.columns)

    def _from_feed(self) -> DataFrame:
        # Parquet null-count statistics let this filter skip the initial history without reading it.
        return self.table.read(lambda df: df.where("record_id IS NOT NULL"))


class FullHistoryStore(HistoryStore):
    """Stores every period, plus a separate snapshot of the initial history before any merges."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            KeyedTable(
                spark, path, TRANSACTIONS.key, feed.VERSION_COLUMNS, keep_start=True
            )
        )

    def changes(self) -> DataFrame:
        """Return all rows, marked as inserted, updated or unchanged relative to the initial history."""
        return feed.upsert_records(self.table.read_start(), self._from_feed())


class RecentHistoryStore(HistoryStore):
    """Stores only the history needed to compute facility snapshots.

    The feed never deletes periods, so a period that has left the lookback window cannot re-enter it. The table is
    therefore trimmed to each facility's most recent periods on initialization and on every full rewrite.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            KeyedTable(
                spark,
                path,
                TRANSACTIONS.key,
                feed.VERSION_COLUMNS,
                trim=_trim_to_lookback,
            )
        )

    def start_from(self, positions: DataFrame, valid_facilities_df: DataFrame) -> None:
        super().start_from(_trim_to_lookback(positions), valid_facilities_df)


def _trim_to_lookback(positions: DataFrame) -> DataFrame:
    return get_recent_periods(positions, STANDARD_LOOKBACK.periods)
