"""Queries that run each corpus operator on a data directory with production settings.

A data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding). When an operator's output is as large as the corpus, its query returns digests
instead, which can be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import bpe
from loanlens.llm.batches import configure_workers
from loanlens.llm.chat import format_chats
from loanlens.llm.chunks import resolve_tokenizer_path
from loanlens.llm.decontamination import flag_leaks, split_items
from loanlens.llm.embedding_dedup import find_near_duplicate_vectors
from loanlens.llm.language_id import fit_prototypes, identify_language
from loanlens.llm.minhash import find_near_duplicates
from loanlens.llm.substring_dedup import remove_repeated_spans
from loanlens.llm.token_files import read_tokens, tokenize, write_tokens
from loanlens.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from loanlens.llm.url_filter import ALLOW, BLOCK, classify_urls
from loanlens.workspace import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's workers to run the operators, then read a Parquet table from ``data_dir``."""
    configure_workers(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_items(read_table(spark, data_dir, "benchmark"))


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a three-grade severity model (harmless, mild, severe) from binary toxicity labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_severity(docs, labels, grade_col="toxic", split_top_grade=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining words."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tokens to a new directory, then read back each document's offset, token count and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        tokenize(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            END_OF_DOCUMENT,
        ),
        token_dir,
    )
    return read_tokens(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the strongest match for each."""
    return flag_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text with loss spans, dropping any contained in a longer conversation."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether the vector is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_severity_model(spark, data_dir)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using prototypes fitted on all but the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(docs, fit_prototypes(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")
