"""A Parquet table whose upsert and lookup costs scale with the size of the request rather than the table."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlens.operators.dedup import get_latest_records_clustered
from loanlens.operators.frames import union_all
from loanlens.operators.joins import BatchKeys
from loanlens.schemas import INT
from loanlens.workspace import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    find_paths,
    is_local,
    read_text,
    get_folder_size,
    write_text,
)

START = "start"
FULL = "full"
MERGED = "merged"
CHANGES = "changes"
BUCKET_COLUMNS = [StructField("buckets", INT), StructField("bucket", INT)]

# Rewrite the table only when its deltas reach this fraction of the base size. Below that, compact just the deltas.
COMPACTION_RATIO = 0.1

Transform = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table stored as a base snapshot followed by numbered delta commits.

    Each write goes to a new directory, such as ``changes/commit=N``, and is committed once Spark writes its
    ``_SUCCESS`` marker. Interrupted writes are therefore invisible, and files in use by readers are never rewritten.
    After ``compact_after`` upserts, the deltas are compacted into one directory under ``merged`` or, if large enough,
    into a new snapshot under ``full`` with ``trim`` applied. Retention policies may delete ``superseded_folders``.
    With ``keep_start``, the initial snapshot is stored under ``start`` and is never listed as superseded. Concurrent
    writers are not supported.

    Snapshots and compacted deltas are bucketed by the first key column and sorted by ``order`` (the key by default),
    so lookups can skip most of the data.

    By default, the last write for a key wins. A table with one row per entity and period can specify ``version``
    columns instead. The highest version then wins, so rows can be written in any order without reading the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 24,
        trim: Transform = lambda df: df,
        order: Sequence[str] = (),
        keep_start: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.version = list(version)
        self.compact_after = compact_after
        self._trim = trim
        self._order = list(order or key)
        self._keep_start = keep_start
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self._commits())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows, read back from storage."""
        stored_df = self._write(
            df, START if self._keep_start and not self.exists() else FULL
        )
        self._schema = stored_df.schema
        return stored_df

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the written rows, read back from storage. Keys must not be null."""
        if not self.exists():
            return self.replace(df)
        stored_df = self._write(df, CHANGES)
        base, *deltas = self._live_commits()
        if len(deltas) >= self.compact_after:
            base_size, *delta_sizes = (
                get_folder_size(self.spark, self._folder(*commit))
                for commit in [base, *deltas]
            )
            if sum(delta_sizes) < COMPACTION_RATIO * base_size:
                self._write(self._standing(self._scan(deltas)), MERGED)
            else:
                self.replace(self._trim(self.read()))
        return stored_df

    def read(
        self, key_filter: Transform = lambda df: df, touched: BatchKeys | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to those whose first key column is in ``touched``.

        ``key_filter`` applies any other filter on the keys. It runs on the stored files before versions are
        resolved, so excluded keys only incur the cost of the scan.
        """
        base, *deltas = self._live_commits()
        if deltas and self.version:
            return self._standing(key_filter(self._scan([base, *deltas], touched)))
        df = key_filter(self._scan([base], touched))
        if deltas:
            deltas_df = key_filter(self._scan(deltas, touched))
            latest_df = self._standing(deltas_df) if len(deltas) > 1 else deltas_df
            df = union_all([df.join(deltas_df, self.key, "left_anti"), latest_df])
        return df.select(self._row_schema().names)

    def read_versions(self, touched: BatchKeys | None = None) -> DataFrame:
        """Return the current rows and any uncompacted older versions, avoiding the deduplication shuffle."""
        return self._scan(self._live_commits(), touched).drop("commit")

    def read_start(self) -> DataFrame:
        """Return the initial snapshot of a table created with ``keep_start``."""
        return self._scan([(0, START)]).drop("commit")

    def superseded_folders(self) -> list[str]:
        """Return the commit directories that new reads no longer need."""
        retained_commits = {(0, START), *self._live_commits()}
        return [
            self._folder(*commit)
            for commit in self._commits()
            if commit not in retained_commits
        ]

    def _standing(self, versions_df: DataFrame) -> DataFrame:
        if self.version:
            return get_latest_records_clustered(
                versions_df, self.key, self.version
            ).select(self._row_schema().names)
        last_commit = F.max("commit").over(Window.partitionBy(self.key))
        return (
            versions_df.withColumn("last", last_commit)
            .where("commit = last")
            .select(self._row_schema().names)
        )

    def _scan(
        self, commits: Sequence[tuple[int, str]], touched: BatchKeys | None = None
    ) -> DataFrame:
        """Read the given commits, adding each row's commit ID as a ``commit`` column."""
        schema, dfs = self._row_schema(), []
        for commit_id, commit_type in (
            commit for commit in commits if commit[1] != CHANGES
        ):
            commit_dir = self._folder(commit_id, commit_type)
            df = self.spark.read.schema(StructType([*schema, *BUCKET_COLUMNS])).parquet(
                commit_dir
            )
            for buckets_dir in (
                find_paths(self.spark, f"{commit_dir}/buckets=*") if touched else []
            ):
                df = df.where(
                    touched.in_bucket("bucket", int(buckets_dir.rpartition("=")[2]))
                )
            dfs.append(df.select(*schema.names, F.lit(commit_id).alias("commit")))
        if delta_dirs := [
            self._folder(*commit) for commit in commits if commit[1] == CHANGES
        ]:
            reader = self.spark.read.schema(
                StructType([*schema, StructField("commit", INT)])
            )
            dfs.append(
                reader.option("basePath", f"{self.path}/{CHANGES}").parquet(*delta_dirs)
            )
        return touched.narrow(union_all(dfs)) if touched else union_all(dfs)

    def _row_schema(self) -> StructType:
        if self._schema is None:
            schema_json = read_text(
                self.spark, f"{self.path}/schemas/{self._live_commits()[0][0]}.json"
            )
            self._schema = StructType.fromJson(json.loads(schema_json))
        return self._schema

    def _write(self, df: DataFrame, commit_type: str) -> DataFrame:
        commit_id = (
            max((existing_id for existing_id, _ in self._commits()), default=-1) + 1
        )
        commit_dir = self._folder(commit_id, commit_type)
        if commit_type == CHANGES:
            writer = df.sortWithinPartitions(*self._order).write
        else:
            # Store the schema separately: an empty partitioned write produces no files to infer it from.
            write_text(
                self.spark, f"{self.path}/schemas/{commit_id}.json", df.schema.json()
            )
            num_buckets = self._bucket_count()
            bucket_key = self.key[0]
            bucket_cols = {
                "buckets": F.lit(num_buckets),
                "bucket": F.pmod(F.hash(bucket_key), num_buckets),
            }
            bucketed_df = df.repartition(num_buckets, bucket_key).withColumns(
                bucket_cols
            )
            writer = bucketed_df.sortWithinPartitions(
                *bucket_cols, *self._order
            ).write.partitionBy(*bucket_cols)
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(commit_dir, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(commit_dir).select(df.columns)

    def _bucket_count(self) -> int:
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            min(num_partitions, self.spark.sparkContext.defaultParallelism)
            if is_local(self.spark)
            else num_partitions
        )

    def _live_commits(self) -> list[tuple[int, str]]:
        """Return the latest base snapshot, the latest compacted delta after it (if any), and all later deltas."""
        live_commits = []
        for commit_id, commit_type in self._commits():
            live_commits = [
                *{CHANGES: live_commits, MERGED: live_commits[:1]}.get(commit_type, []),
                (commit_id, commit_type),
            ]
        if not live_commits:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return live_commits

    def _commits(self) -> list[tuple[int, str]]:
        marker_parts = [
            marker.split("/")
            for marker in find_paths(
                self.spark, f"{self._folder('*', '*')}/{SUCCESS_MARKER}"
            )
        ]
        return sorted(
            (int(dir_name.removeprefix("commit=")), commit_type)
            for *_, commit_type, dir_name, _ in marker_parts
        )

    def _folder(self, commit_id: int | str, commit_type: str) -> str:
        return f"{self.path}/{commit_type}/commit={commit_id}"
