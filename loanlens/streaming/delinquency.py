"""Streaming delinquency metrics from the feed. Late records are never dropped and correct the affected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.credit import HIGH_RISK_DPD
from loanlens.operators import feed
from loanlens.operators.joins import BatchKeys
from loanlens.schemas import FEED
from loanlens.sources.keyed_table import KeyedTable
from loanlens.streaming.job import StreamingJob
from loanlens.workspace import run_concurrently

SECONDS_PER_DAY = 86_400


class MonthlyTotalsJob(StreamingJob):
    """Maintains facility counts and exposure per month and delinquency bucket.

    The latest record for each facility and month is stored. Totals for the months in a batch are recomputed from
    those records rather than adjusted incrementally, so replaced amounts do not accumulate rounding errors.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.positions = KeyedTable(
            spark, f"{folder}/monthly_positions", feed.MONTH_KEY, feed.RECENCY_COLUMNS
        )
        self.totals = KeyedTable(spark, f"{folder}/monthly_totals", ["month_end"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_positions_df = self.positions.upsert(
            feed.get_monthly_positions(batch_df).sortWithinPartitions("month_end")
        )
        # There are few enough distinct months to collect. As literals, they are pushed down to the Parquet scans.
        months = [
            row.month_end
            for row in new_positions_df.select("month_end").distinct().collect()
        ]
        latest_positions_df = self.positions.read(
            lambda df: df.where(F.col("month_end").isin(months))
        )
        self.totals.upsert(feed.aggregate_monthly_totals(latest_positions_df))

    def result(self) -> DataFrame:
        return self.totals.read()


class DelinquencyAlertsJob(StreamingJob):
    """Raises an alert whenever a facility crosses the serious delinquency threshold.

    An out-of-order report can raise, update or retract later alerts, so all reports are stored and each batch
    re-evaluates the later reports of its facilities. Only one report per facility is read from the days before the
    batch's earliest report, so the cost of a batch does not grow with the total number of reports received.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = HIGH_RISK_DPD
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.reports = KeyedTable(
            spark,
            f"{folder}/reports",
            ["facility_id", *FEED.key],
            order=["received_at"],
        )
        self.daily_reports = KeyedTable(
            spark, f"{folder}/daily_reports", feed.DAY_KEY, feed.RECENCY_COLUMNS
        )
        self.verdicts = KeyedTable(spark, f"{folder}/alerts", FEED.key)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reports_df = self.reports.upsert(feed.get_dpd_reports(batch_df))
        batch_keys, (min_epoch_seconds,), _ = run_concurrently(
            self.spark,
            lambda: BatchKeys(new_reports_df, "facility_id"),
            new_reports_df.agg(F.unix_seconds(F.min("received_at"))).first,
            lambda: self.daily_reports.upsert(feed.daily_reports(new_reports_df)),
        )
        day_start = F.timestamp_seconds(
            F.lit((min_epoch_seconds or 0) // SECONDS_PER_DAY * SECONDS_PER_DAY)
        )
        prior_df = (
            self.daily_reports.read_versions(batch_keys)
            .where(F.col("received_at") < day_start)
            .drop("intake_date")
        )
        reports_df = (
            self.reports.read_versions(batch_keys)
            .where(F.col("received_at") >= day_start)
            .unionByName(prior_df)
        )
        self.verdicts.upsert(
            feed.reevaluate_alerts(reports_df, new_reports_df, self.threshold)
        )

    def result(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self.verdicts.read().where("is_alert").drop("is_alert")
