"""Helpers for running NumPy code inside Spark tasks on size-bounded slices of Arrow batches."""

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.ragged import lengths_to_offsets, iter_row_batches
from loanlens.workspace import add_package_to_worker_path

# This slice size keeps intermediate arrays CPU-cache friendly and well within worker memory.
SLICE_BYTES = 1 << 20
# Keep Arrow batches small: the JVM and the Python worker each hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def configure_workers(spark: SparkSession) -> None:
    """Make the package importable on Python workers, and limit the Arrow batch size unless already configured."""
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. Texts are never split, so a long text can exceed the target."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    return (slice(start, end) for start, end in iter_row_batches(offsets, target_bytes))


def map_batch_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each Arrow batch slice of ``df`` and return the resulting rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch[text_col]):
                yield func(batch[row_slice])
        _release_memory()

    configure_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame, text: Column, func: Callable[[pa.Array], pa.StructArray], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to batch slices of ``text``. No other column leaves the JVM."""

    @F.arrow_udf(schema)
    def struct_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(texts):
                yield func(texts[row_slice])
        _release_memory()

    configure_workers(df.sparkSession)
    # The UDF is deterministic; asNondeterministic() only stops Spark from re-evaluating it for a downstream filter.
    temp_col = f"derived_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct_udf.asNondeterministic()(text))
    return struct_df.withColumns(
        {name: struct_df[temp_col][name] for name in struct_udf.returnType.names}
    ).drop(temp_col)


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def compute_num_groups(df: DataFrame, total_size: float, group_size: int) -> int:
    """Return the number of groups needed to fit ``total_size``, and at least the number of shuffle partitions."""
    return max(
        math.ceil(total_size / group_size),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks, and both pools would otherwise stay at their peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
