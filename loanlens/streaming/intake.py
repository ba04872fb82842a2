"""Streaming jobs that ingest delivered files, validate feed records and monitor intake volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlens.operators import feed
from loanlens.operators.dedup import drop_redeliveries
from loanlens.operators.frames import union_all
from loanlens.operators.joins import BatchKeys
from loanlens.operators.validation import STANDALONE_TRANSACTION_RULES, validate_rows
from loanlens.schemas import FEED, TEXT, TRANSACTIONS
from loanlens.sources.keyed_table import KeyedTable
from loanlens.streaming.job import AccountsJob, BatchLog, StreamingJob
from loanlens.workspace import checkpoint, map_concurrently, persisted

REASONS_FIELD = StructField("reasons", TEXT)


class FileIngestJob(StreamingJob):
    """Appends valid rows from ``read_delivery_stream`` to a Parquet table and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        delivery_schema = TRANSACTIONS.schema.add("delivery", TEXT)
        self.kept = BatchLog(spark, f"{folder}/transactions", delivery_schema)
        self.rejected = BatchLog(
            spark, f"{folder}/quarantine", StructType([*delivery_schema, REASONS_FIELD])
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        _route_by_validity(
            validate_rows(batch_df, STANDALONE_TRANSACTION_RULES),
            batch_id,
            self.kept,
            self.rejected,
        )

    def result(self) -> DataFrame:
        """Return valid and rejected row counts per delivery, with the valid rows' total exposure and latest period."""
        return (
            union_all(
                [self.kept.read(), self.rejected.read().select("delivery", "reasons")]
            )
            .groupBy("delivery")
            .agg(
                F.count_if(F.isnull("reasons")).alias("kept_rows"),
                F.count("reasons").alias("rejected_rows"),
                F.sum("outstanding_exposure").alias("kept_exposure"),
                F.max("period_end_date").alias("last_period"),
            )
        )


class FeedValidationJob(AccountsJob):
    """Deduplicates and validates feed records, routing each to the accepted or quarantine table."""

    def __init__(
        self, spark: SparkSession, folder: str, valid_facilities_df: DataFrame
    ):
        super().__init__(spark, folder, valid_facilities_df.select("facility_id"))
        self.accepted = BatchLog(spark, f"{folder}/accepted", FEED.schema)
        self.quarantined = BatchLog(
            spark, f"{folder}/quarantine", FEED.schema.add(REASONS_FIELD)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_redeliveries(stream, "record_id")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            # Checkpoint the keys. With the batch on both sides of the join, Spark would use the cache for one side
            # and rerun the deduplication for the other.
            valid_facilities_df = self.accounts.read(
                touched=BatchKeys(batch_df, "facility_id", keep=checkpoint)
            )
            _route_by_validity(
                feed.validate_records(batch_df, valid_facilities_df),
                batch_id,
                self.accepted,
                self.quarantined,
            )

    def result(self) -> DataFrame:
        """Return accepted and quarantined records with their ``status`` and ``reasons``."""
        tables = {"accepted": self.accepted, "quarantined": self.quarantined}
        records_df = union_all(
            table.read().withColumn("status", F.lit(status))
            for status, table in tables.items()
        )
        return records_df.select(*FEED.columns, "status", "reasons")


class IntakeMonitorJob(StreamingJob):
    """Materializes ``feed.daily_intake``. Spark holds the aggregation state and emits the updated days."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = KeyedTable(spark, f"{folder}/daily_intake", ["intake_date"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feed.daily_intake(stream)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.days.read()


def _route_by_validity(
    validated_df: DataFrame,
    batch_id: int,
    valid_log: BatchLog,
    quarantine_log: BatchLog,
) -> None:
    filters = {valid_log: "is_valid", quarantine_log: "NOT is_valid"}
    with persisted(validated_df):
        map_concurrently(
            validated_df.sparkSession,
            lambda log: log.append(validated_df.where(filters[log]), batch_id),
            filters,
        )
