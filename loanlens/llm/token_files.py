"""Read and write a tokenized corpus as entropy-coded blocks that can be decoded in parallel.

A corpus is a directory of three Parquet tables, so Spark's commit protocol protects it against executor failures:

- ``frequencies`` (token, frequency): the shared frequency table used to encode all blocks.
- ``blocks``: one row per block of complete documents sorted by id. Each row holds the document ids and lengths, the
  block's offset in its shard, the coder checkpoint, the encoded word stream and a CRC-32 of the block's content.
- ``shards`` (shard, shard_start): the offset of each id range in the corpus. This table is written last, so a
  directory without it is incomplete.

In Spark, ``tokens`` is a binary column of packed 2- or 4-byte little-endian unsigned integers.
"""

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.batches import (
    add_columns,
    compute_num_groups,
    iter_batch_slices,
    sanitize_utf8,
)
from loanlens.llm.chunks import (
    ChunkCache,
    join_chunks,
    load_tokenizer,
    read_tokenizer_json,
)
from loanlens.llm.ragged import Ragged, as_structs, lengths_to_offsets
from loanlens.llm.rans import CorruptBlockError, FrequencyTable
from loanlens.workspace import staging

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 27
# These limits cap the size of the collected and broadcast arrays, which have one entry per token id or shard.
MAX_TOKEN_ID = 1 << 22
MAX_SHARDS = 1 << 20

FREQUENCY_SCHEMA = "token long, frequency long"
SHARD_SCHEMA = "shard long, shard_start long"
BLOCK_SCHEMA = (
    "shard long, position long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>, "
    "checkpoint binary, stream binary, checksum long"
)


class _CachedEncoder:
    """A ``tokenizers`` encoder with a chunk cache, loaded lazily on the worker."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def cache(self) -> ChunkCache:
        encode = load_tokenizer(self._definition).encode

        def encode_uncached(chunks: pa.Array) -> Ragged:
            texts, first_chunks = join_chunks(chunks)
            encodings = [encode(text, add_special_tokens=False) for text in texts]
            ids = Ragged.from_lists([encoding.ids for encoding in encodings], np.int32)
            starts = np.array(
                [start for encoding in encodings for start, _ in encoding.offsets],
                np.int64,
            )
            chunk_starts = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
            return Ragged(
                ids.values,
                np.searchsorted(
                    chunk_starts[first_chunks][ids.owners] + starts, chunk_starts
                ),
            )

        return ChunkCache(encode_uncached)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    width: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``tokens`` column with the ids the ``tokenizers`` library produces for the full text, plus ``end_id``.

    Each id takes ``width`` bytes. ``end_id`` always comes last and is the only token for null or empty text.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    if (
        not 0
        <= end_id
        <= max(end_id, load_tokenizer(tokenizer_json).get_vocab_size() - 1)
        < 1 << 8 * width
    ):
        raise ValueError(f"the ids do not fit unsigned integers of {width} bytes")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _CachedEncoder(tokenizer_json)
    )

    def tokenize_batch(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_encoder.value.cache.encode(texts)
        ids_with_eos = np.insert(
            ids.values.astype(f"<u{width}"), ids.offsets[1:], end_id
        )
        return as_structs(
            tokens=Ragged.from_lengths(ids_with_eos, ids.lengths + 1).to_binary()
        )

    return add_columns(docs, sanitize_utf8(text_col), tokenize_batch, "tokens binary")


def write_tokens(
    docs: DataFrame,
    path: str,
    width: int = 2,
    id_col: str = "doc_id",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write the ``tokens`` column (``width`` bytes per token) to a new directory, sorted by ``id_col``.

    Every row is written, but only its id and tokens. Null ids sort first, ties are broken by a hash of the tokens,
    and null tokens are stored as an empty document. A document longer than ``block_tokens`` produces an oversized
    block. Empty input produces a valid, empty corpus.
    """
    spark = docs.sparkSession
    with staging(spark) as materialize:
        tokenized_df = materialize(
            docs.select(F.col(id_col).cast("long").alias("doc_id"), "tokens")
        )
        counts = _count_tokens(tokenized_df, width)
        freq_table = FrequencyTable.from_counts(counts)
        _write_dense_array(
            spark, freq_table.frequencies, FREQUENCY_SCHEMA, f"{path}/frequencies"
        )
        broadcast_table = spark.sparkContext.broadcast(freq_table)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            position = 0
            for batch in batches:
                for batch_slice in iter_batch_slices(
                    batch["tokens"], block_tokens * width
                ):
                    tokens = _unpack_tokens(batch["tokens"][batch_slice], width)
                    yield _encode_block(
                        broadcast_table.value, batch[batch_slice], tokens, position
                    )
                    position += len(tokens.values)

        n_shards = min(compute_num_groups(docs, counts.sum(), SHARD_TOKENS), MAX_SHARDS)
        sorted_df = (
            tokenized_df.withColumn("tie", F.xxhash64("tokens"))
            .repartitionByRange(n_shards, "doc_id", "tie")
            .sortWithinPartitions("doc_id", "tie")
            .select(
                F.spark_partition_id().cast("long").alias("shard"), "doc_id", "tokens"
            )
        )
        # Rows are large, so check the row group size after every row.
        options = {
            "compression": "none",
            "parquet.page.size.row.check.min": 1,
            "parquet.block.size": 16 << 20,
        }
        sorted_df.mapInArrow(encode_shard, BLOCK_SCHEMA).write.options(
            **options
        ).parquet(f"{path}/blocks")

    lengths_df = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .select("shard", F.explode("lengths"))
    )
    shard_sizes = _collect_dense_array(lengths_df.groupBy("shard").sum("col"))
    _write_dense_array(
        spark, lengths_to_offsets(shard_sizes), SHARD_SCHEMA, f"{path}/shards"
    )


def read_tokens(
    spark: SparkSession,
    path: str,
    width: int = 4,
    id_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a stored corpus as ``doc_id``, ``start``, ``n_tokens`` and ``tokens`` (``width`` bytes per token).

    ``start`` is the document's token offset in the corpus. If ``id_range`` (inclusive) is set, only blocks that
    overlap it are decoded and only matching documents are returned. A checksum mismatch fails the read.
    """
    frequencies = _collect_dense_array(
        spark.read.schema(FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
    )
    if len(frequencies) > 1 << 8 * width:
        raise ValueError(f"the ids do not fit unsigned integers of {width} bytes")
    shard_starts = _collect_dense_array(
        spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    )
    broadcast_metadata = spark.sparkContext.broadcast(
        (FrequencyTable(frequencies.astype(np.uint64)), shard_starts)
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield _decode_block(
                    *broadcast_metadata.value,
                    batch.slice(row_index, 1).to_pylist()[0],
                    width,
                )

    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if id_range:
        blocks_df = blocks_df.where(
            (F.col("last_doc_id") >= id_range[0])
            & (F.col("first_doc_id") <= id_range[1])
        )
    docs = blocks_df.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, tokens binary"
    )
    return docs.where(F.col("doc_id").between(*id_range)) if id_range else docs


def _unpack_tokens(tokens: pa.Array, width: int) -> Ragged:
    packed = Ragged.from_arrow(tokens)
    if np.any(packed.offsets % width):
        raise ValueError(f"tokens must be whole integers of {width} bytes")
    return Ragged(packed.values.view(f"<u{width}"), packed.offsets // width)


def _count_tokens(tokenized_df: DataFrame, width: int) -> np.ndarray:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(min(1 << 8 * width, MAX_TOKEN_ID), np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["tokens"]):
                tokens = _unpack_tokens(batch["tokens"][batch_slice], width).values
                if tokens.max(initial=0) >= len(counts):
                    raise ValueError(f"token ids must be below {MAX_TOKEN_ID}")
                slice_counts = np.bincount(tokens)
                counts[: len(slice_counts)] += slice_counts
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("tokens").mapInArrow(
        count_partition_tokens, FREQUENCY_SCHEMA
    )
    return _collect_dense_array(partial_counts_df.groupBy("token").sum("frequency"))


def _encode_block(
    freq_table: FrequencyTable, batch: pa.RecordBatch, tokens: Ragged, position: int
) -> pa.RecordBatch:
    checkpoint, stream = freq_table.encode(tokens.values)
    doc_ids = batch["doc_id"].to_pylist()
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    return pa.record_batch(
        {
            "shard": batch["shard"][:1],
            "position": [position],
            "first_doc_id": pa.array(non_null_ids[:1], pa.int64()),
            "last_doc_id": pa.array(non_null_ids[-1:], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [tokens.lengths],
            "checkpoint": [checkpoint],
            "stream": [stream],
            "checksum": [_checksum(batch["doc_id"], tokens)],
        }
    )


def _decode_block(
    freq_table: FrequencyTable, shard_starts: np.ndarray, block: dict, width: int
) -> pa.RecordBatch:
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    offsets = lengths_to_offsets(block["lengths"])
    tokens = Ragged(
        freq_table.decode(block["checkpoint"], block["stream"], offsets[-1]), offsets
    )
    if _checksum(doc_ids, tokens) != block["checksum"]:
        raise CorruptBlockError(
            f"wrong checksum at token {block['position']} of shard {block['shard']}"
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": shard_starts[block["shard"]] + block["position"] + offsets[:-1],
            "n_tokens": tokens.lengths,
            "tokens": tokens.with_values(
                tokens.values.astype(f"<u{width}", copy=False)
            ).to_binary(),
        }
    )


def _checksum(doc_ids: pa.Array, tokens: Ragged) -> int:
    index = np.concatenate([doc_ids.fill_null(0).to_numpy(), tokens.offsets]).astype(
        "<i8"
    )
    return zlib.crc32(tokens.values.astype("<u4", copy=False), zlib.crc32(index))


def _collect_dense_array(df: DataFrame) -> np.ndarray:
    """Collect a small (index, value) DataFrame into a dense array, filling missing indices with zero."""
    indices, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(indices.max(initial=-1) + 1, np.int64)
    dense[indices] = values
    return dense


def _write_dense_array(
    spark: SparkSession, values: np.ndarray, schema: str, path: str
) -> None:
    table = pa.table(
        [np.arange(len(values)), values.astype(np.int64)],
        StructType.fromDDL(schema).names,
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)
