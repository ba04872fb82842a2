"""Streaming jobs that maintain one row per facility: its latest snapshot or its risk score."""

from abc import abstractmethod
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.training import load_model, with_score
from loanlens.operators.features import build_latest_features, with_proxy_label
from loanlens.operators.feed import get_latest_valid_records
from loanlens.operators.history import snapshots
from loanlens.operators.joins import BatchKeys
from loanlens.operators.reports import SCORE_COLUMNS
from loanlens.operators.validation import POSITION_RULES, passes_all
from loanlens.sources.keyed_table import KeyedTable
from loanlens.streaming.history_store import RecentHistoryStore
from loanlens.streaming.job import AccountsJob


class IncrementalFacilityJob(AccountsJob):
    """Merges each batch into the recent history and recomputes only the affected facilities."""

    def __init__(
        self, spark: SparkSession, folder: str, accounts_df: DataFrame, table_name: str
    ):
        super().__init__(spark, folder, accounts_df)
        self.history = RecentHistoryStore(spark, f"{folder}/recent_history")
        self.table = KeyedTable(spark, f"{folder}/{table_name}", ["facility_id"])

    @abstractmethod
    def describe(self, batch_keys: BatchKeys | None = None) -> DataFrame:
        """Compute the output row for each facility with history, optionally limited to ``batch_keys``."""

    def start_from(self, positions_df: DataFrame) -> None:
        """Initialize the job from the accounts' clean history. Safe before every start; repeat calls are no-ops."""
        self.store_accounts()
        self.history.start_from(positions_df, self.accounts.read())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = BatchKeys(
            batch_df.where(passes_all(POSITION_RULES)), "facility_id"
        )
        self.history.merge(
            get_latest_valid_records(batch_df, self.accounts.read(touched=batch_keys))
        )
        self.table.upsert(self.describe(batch_keys))

    def result(self) -> DataFrame:
        return self.table.read()


class LiveSnapshotsJob(IncrementalFacilityJob):
    """Maintains each facility's latest period with its trailing features."""

    def __init__(self, spark: SparkSession, folder: str, accounts_df: DataFrame):
        super().__init__(spark, folder, accounts_df.select("facility_id"), "snapshots")

    def describe(self, batch_keys: BatchKeys | None = None) -> DataFrame:
        return snapshots(self.history.read(batch_keys))

    def start_from(self, positions_df: DataFrame) -> None:
        super().start_from(positions_df)
        if not self.table.exists():
            self.table.replace(self.describe())


class LiveScoresJob(IncrementalFacilityJob):
    """Rescores each facility updated by the feed using a saved model. The model is never retrained."""

    def __init__(
        self, spark: SparkSession, folder: str, accounts_df: DataFrame, model_path: str
    ):
        super().__init__(spark, folder, accounts_df, "scores")
        self.model_path = model_path

    @cached_property
    def model(self) -> PipelineModel:
        return load_model(self.model_path)

    def describe(self, batch_keys: BatchKeys | None = None) -> DataFrame:
        features_df = with_proxy_label(
            build_latest_features(
                self.history.read(batch_keys), self.accounts.read(touched=batch_keys)
            )
        )
        return with_score(self.model, features_df).select(*SCORE_COLUMNS)
