"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loanlens.schemas import FEED

# By default Spark ignores files a week older than the newest one it has seen, which often skips late-arriving copies.
MAX_FILE_AGE = "365000d"


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader that processes each file exactly once, regardless of modification time."""
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_feed_stream(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream feed records from the Parquet files in ``landing_dir``."""
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(FEED.schema)
        .parquet(landing_dir)
    )
