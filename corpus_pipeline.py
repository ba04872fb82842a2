"""Convert raw documents to training token ids: filter toxicity, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output, and the data directory, which also contains the labels and the
benchmark. Each result is materialized as Parquet, so losing an executor recomputes at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import bpe
from loanlens.llm.chunks import resolve_tokenizer_path
from loanlens.llm.decontamination import drop_leaks
from loanlens.llm.minhash import drop_near_duplicates
from loanlens.llm.queries import (
    TOKENIZER_FILENAME,
    read_benchmark_items,
    read_table,
    train_severity_model,
)
from loanlens.llm.substring_dedup import deduplicate_substrings
from loanlens.llm.toxicity import drop_toxic
from loanlens.workspace import new_scratch_path, staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are always kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, drop documents left empty as a result, and recompute ``n_chars``."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with no words or a null id are kept."""
    return drop_leaks(docs, read_benchmark_items(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. A null or empty text has no tokens."""
    encoded = bpe.encode(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_test_items),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output is retained, in a new directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_path = output_dir or new_scratch_path(spark, "corpus")
    *cleaning_stages, (_, encode) = STAGES
    with staging(spark) as materialize:
        for _, clean in cleaning_stages:
            docs = materialize(clean(spark, docs, sf_dir))
        encode(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the documents, labels and benchmark as Parquet tables"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run_pipeline(spark, arguments.data_dir, arguments.output_dir)


if __name__ == "__main__":
    main()
