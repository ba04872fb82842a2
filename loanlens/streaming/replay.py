"""Replay an archive through a streaming job to backfill or rebuild its tables.

The archive is written to the job's landing directory in chunks (``wave-*``). After each chunk, the job resumes,
processes the available data and stops, as it would under a scheduler. Each chunk has a deterministic name and is
written once, so an interrupted or completed replay is safe to rerun.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.schemas import CSV_LINES, FEED, TableSpec
from loanlens.sources.deliveries import unpack_deliveries, read_delivery_stream
from loanlens.sources.landing import read_feed_stream
from loanlens.streaming.job import StreamingJob
from loanlens.workspace import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, find_paths

WAVES = 3


def replay_feed(
    archive_df: DataFrame, job: StreamingJob, num_chunks: int = WAVES
) -> DataFrame:
    """Replay a Parquet table of feed records through a job and return its result.

    Each chunk takes the next range of rows from every file, preserving the stored record order.
    """
    row_index = F.col("_metadata.row_index")
    max_row_index, fingerprint = archive_df.agg(
        F.max(row_index), _fingerprint(row_index, *FEED.key)
    ).first()
    chunk_size = (max_row_index or 0) // num_chunks + 1
    return _replay(
        job,
        fingerprint,
        [
            archive_df.where(row_index.between(start, start + chunk_size - 1))
            for start in range(0, num_chunks * chunk_size, chunk_size)
        ],
        lambda df, chunk_dir: df.select(FEED.columns)
        .write.options(**SUCCESS_MARKER_OPTIONS)
        .parquet(chunk_dir, mode="overwrite"),
        lambda landing_dir: read_feed_stream(job.spark, landing_dir),
    )


def replay_deliveries(
    lines_df: DataFrame, spec: TableSpec, job: StreamingJob
) -> DataFrame:
    """Replay one table's archived lines through a job in two chunks: the first delivery, then the rest."""
    table_lines_df = lines_df.where(F.col("file_name") == spec.file_name)
    first_delivery, fingerprint = table_lines_df.agg(
        F.min("delivery"), _fingerprint("delivery", *CSV_LINES.key)
    ).first()
    return _replay(
        job,
        fingerprint,
        [
            table_lines_df.where(F.col("delivery") == first_delivery),
            table_lines_df.where(F.col("delivery") != first_delivery),
        ],
        lambda df, chunk_dir: unpack_deliveries(df, chunk_dir, mode="overwrite"),
        lambda landing_dir: read_delivery_stream(job.spark, f"{landing_dir}/*", spec),
    )


def _replay(
    job: StreamingJob,
    fingerprint: str,
    chunks: Sequence[DataFrame],
    write_chunk: Callable[[DataFrame, str], None],
    read_stream: Callable[[str], DataFrame],
) -> DataFrame:
    """Write and process each chunk in order, then return the job's result.

    A chunk without a success marker is rewritten first, so the job never reads a partial write.
    """
    landing_dir = f"{job.folder}/landing"
    suffix = f"-of-{len(chunks)}-{fingerprint}"
    if not all(
        chunk_dir.endswith(suffix)
        for chunk_dir in find_paths(job.spark, f"{landing_dir}/wave-*")
    ):
        raise ValueError(f"{job.folder} holds the replay of another archive")
    for chunk_number, chunk_df in enumerate(chunks, 1):
        chunk_dir = f"{landing_dir}/wave-{chunk_number}{suffix}"
        is_new = not find_paths(job.spark, f"{chunk_dir}/{SUCCESS_MARKER}")
        if is_new:
            write_chunk(chunk_df, chunk_dir)
        if is_new or chunk_number == len(chunks):
            job.catch_up(read_stream(landing_dir))
    return job.result()


def _fingerprint(*key_cols: Column | str) -> Column:
    return F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*key_cols))))
