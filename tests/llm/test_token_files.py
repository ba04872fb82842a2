"""Token blocks round-trip losslessly, compress close to their entropy and detect corruption."""

import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.queries import read_table, stored_tokens
from loanlens.llm.rans import CorruptBlockError, FrequencyTable
from loanlens.llm.token_files import read_tokens, tokenize, write_tokens
from tests.llm.corpora import collect_sorted, make_documents, table
from tests.llm.test_bpe import FRAGMENTS, TOKENIZER_EDGE_CASES


def token_ids_to_bytes(ids, width: int = 2) -> bytes:
    return np.array(ids, f"<u{width}").tobytes()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, np.ndarray]]:
    rng = np.random.default_rng(0)
    lengths = {
        int(doc_id): int(rng.integers(0, 300))
        for doc_id in rng.permutation(np.arange(-50, 400, 3))
    }
    docs = {
        doc_id: rng.zipf(1.3, length) % 65_536
        for doc_id, length in (lengths | {2**62: 20_000}).items()
    }
    corpus_dir = str(tmp_path_factory.mktemp("tokens") / "corpus")
    rows = [
        (doc_id, token_ids_to_bytes(ids), "clash", 1) for doc_id, ids in docs.items()
    ]
    write_tokens(
        table(spark, rows, "doc_id long, tokens binary, shard string, tie int"),
        corpus_dir,
        block_tokens=1000,
    )
    return corpus_dir, dict(sorted(docs.items()))


@given(st.integers(0, 5000), st.sampled_from([1, 2, 300, 70_000]), st.integers(0, 99))
@settings(deadline=None, max_examples=40)
def test_block_encoding_round_trips(count, alphabet_size, seed):
    symbols = np.random.default_rng(seed).zipf(1.2, count) % alphabet_size
    frequencies = FrequencyTable.from_counts(np.bincount(symbols))
    assert np.array_equal(
        frequencies.decode(*frequencies.encode(symbols), count), symbols
    )


def test_encoded_block_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 300_000) % 50_000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert (
        sum(map(len, FrequencyTable.from_counts(counts).encode(symbols)))
        < 1.02 * entropy_bytes
    )


def test_encodes_very_rare_symbols_and_rejects_unseen_symbols():
    frequencies = FrequencyTable.from_counts(np.array([10**14, 0, 1]))
    symbols = np.array([2, 2, 0, 2] * 300)
    assert np.array_equal(
        frequencies.decode(*frequencies.encode(symbols), len(symbols)), symbols
    )
    with pytest.raises(ValueError, match="missing"):
        frequencies.encode(np.array([1]))


def test_detects_truncated_stream():
    symbols = np.arange(2000) % 97
    frequencies = FrequencyTable.from_counts(np.bincount(symbols))
    checkpoint, stream = frequencies.encode(symbols)
    with pytest.raises(CorruptBlockError):
        frequencies.decode(checkpoint, stream[:-4], len(symbols))


def test_documents_round_trip_with_offsets_in_id_order(spark, corpus):
    corpus_dir, docs = corpus
    starts = np.cumsum([0, *map(len, docs.values())])
    expected = [
        (doc_id, start, len(ids), token_ids_to_bytes(ids, 4))
        for (doc_id, ids), start in zip(docs.items(), starts)
    ]
    assert collect_sorted(read_tokens(spark, corpus_dir)) == expected
    assert collect_sorted(read_tokens(spark, corpus_dir, id_range=(10, 40))) == [
        row for row in expected if 10 <= row[0] <= 40
    ]
    blocks = spark.read.parquet(f"{corpus_dir}/blocks")
    assert blocks.count() > 20 and blocks.select("shard").distinct().count() > 1


def test_corrupted_block_index_fails_checksum(spark, corpus, tmp_path):
    for name in ("frequencies", "shards", "blocks"):
        df = spark.read.parquet(f"{corpus[0]}/{name}")
        # The lengths are corrupted on purpose.
        df = df.withColumn("lengths", F.reverse("lengths")) if name == "blocks" else df
        df.write.parquet(str(tmp_path / name))
    with pytest.raises(PythonException, match="wrong checksum"):
        read_tokens(spark, str(tmp_path)).collect()


def test_does_not_overwrite_existing_corpus(spark, corpus):
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            table(spark, [(1, token_ids_to_bytes([1]))], "doc_id long, tokens binary"),
            corpus[0],
        )


def test_handles_nulls_duplicate_ids_and_32_bit_tokens(spark, tmp_path):
    wide_tokens = token_ids_to_bytes([70_000, 3], 4)
    rows = [
        (5, wide_tokens),
        (None, token_ids_to_bytes([9], 4)),
        (5, wide_tokens),
        (6, None),
    ]
    write_tokens(
        table(spark, rows, "doc_id long, tokens binary"), str(tmp_path), width=4
    )
    actual = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert actual == [
        (None, 0, 1, token_ids_to_bytes([9], 4)),
        (5, 1, 2, wide_tokens),
        (5, 3, 2, wide_tokens),
        (6, 5, 0, b""),
    ]


def test_empty_input_round_trips(spark, tokenizer_path, tmp_path):
    write_tokens(
        tokenize(make_documents(spark, []), tokenizer_path, end_id=2), str(tmp_path)
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_tokenize_matches_reference_on_edge_cases_and_appends_end_id(
    spark, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    random_texts = [
        "".join(Random(seed).choices(FRAGMENTS, k=30)) for seed in range(2000)
    ]
    texts = [
        *TOKENIZER_EDGE_CASES,
        *random_texts,
        " ".join(f"{chr(code)}{chr(code)} b{chr(code)}c." for code in range(0x340)),
    ]
    docs = make_documents(spark, texts).withColumn("tokens", F.lit(0))
    expected = [
        token_ids_to_bytes(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
        for text in texts
    ]
    assert [
        row.tokens for row in collect_sorted(tokenize(docs, tokenizer_path, end_id=2))
    ] == expected


def test_query_reports_stored_offsets_lengths_and_checksums(
    spark, small_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for row in collect_sorted(read_table(spark, small_dir, "documents")):
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2]
        expected.append(
            (row.doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids, 4)))
        )
        start += len(ids)
    assert collect_sorted(stored_tokens(spark, small_dir)) == expected
