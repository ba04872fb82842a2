"""Test that batched BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import bpe, chunks
from loanlens.llm.chunks import read_tokenizer_json, resolve_tokenizer_path
from loanlens.llm.queries import TOKENIZER_FILENAME, read_table, token_digests
from loanlens.llm.ragged import Ragged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    make_documents,
    table,
)

FRAGMENTS = [*"aAeéß'’s1²!,. \n\t\x1c\x85\u00a0\u2003\u3000\u0301ΣİK中🙂"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|", "'ll", "the"]
TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "It's 2024: they'LL say “hello”…<|endoftext|>x<|ENDOFTEXT|> <|startoftext|>",
    "cafe\u0301 \u0301 aaaaaaa bbbbbbbb !!!!!!!!!",
    "".join(TextGenerator(3).words(3000)),
    TextGenerator(3).text(5000),
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def both(request, tokenizer_dir) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    path = resolve_tokenizer_path(request.param, tokenizer_dir)
    return bpe.BpeTokenizer(read_tokenizer_json(path)), Tokenizer.from_file(path)


def library_round_trip(
    tokenizer: Tokenizer, texts: list
) -> tuple[list[list[int]], list[str]]:
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, [tokenizer.decode(row, skip_special_tokens=False) for row in ids]


def assert_matches_library(
    tokenizer_pair: tuple[bpe.BpeTokenizer, Tokenizer], texts: list
) -> None:
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert (
        [row.tolist() for row in ids],
        tokenizer.decode(ids).to_pylist(),
    ) == library_round_trip(reference, texts)


def test_matches_library_on_edge_cases(both):
    assert_matches_library(both, TOKENIZER_EDGE_CASES)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=200)
def test_matches_library_on_arbitrary_text(both, texts):
    assert_matches_library(both, texts)


def test_matches_library_on_long_words_with_repeated_letters(both):
    text_gen = TextGenerator(5)
    runs = [
        word
        + text_gen.random.choice("aeos") * text_gen.random.choice([0, 0, 1, 2, 3, 90])
        for word in text_gen.words(9000)
    ]
    assert_matches_library(
        both, ["".join(runs), "".join(text_gen.random.choices("ha", k=20_000))]
    )


def test_matches_library_on_mixed_latin_characters(both):
    assert_matches_library(
        both,
        [
            " ".join(
                f"{chr(code_point)}{chr(code_point)} b{chr(code_point)}c. {code_point}"
                for code_point in range(0x340)
            )
        ],
    )


def test_matches_library_across_unicode_range(both):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_library(
        both, [" ".join(f"a{chr(code_point)}" for code_point in code_points)]
    )


def test_matches_library_when_cache_is_full(both, monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_IDS", 0)
    for seed in (11, 12):
        assert_matches_library(both, [TextGenerator(seed).text(300), "the end"])


@given(
    st.permutations([(0, 0, 2), (0, 1, 3), (2, 0, 4), (2, 2, 5), (3, 0, 6), (1, 4, 7)]),
    st.data(),
)
@settings(deadline=None)
def test_applies_merges_by_lowest_rank_then_left_to_right(merges, data):
    def apply_merges(word: list[int]) -> list[int]:
        for left, right, merged_id in merges:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return apply_merges([*word[:i], merged_id, *word[i + 2 :]])
        return word

    words = data.draw(
        st.lists(st.lists(st.sampled_from([0, 0, 1]), max_size=12), max_size=6)
    )
    actual = bpe.MergeTable(np.array(merges, np.int32)).apply(
        Ragged.from_lists(words, np.int32)
    )
    assert [row.tolist() for row in actual] == [apply_merges(word) for word in words]


@pytest.mark.parametrize(
    "change",
    [{"pre_tokenizer": None}, {"decoder": {"type": "BPEDecoder", "suffix": "</w>"}}],
)
def test_rejects_unsupported_tokenizers(tokenizer_path, change):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeTokenizer(
            json.dumps(json.loads(read_tokenizer_json(tokenizer_path)) | change)
        )


def test_dataframe_round_trip_handles_edge_cases_and_column_collisions(
    spark, tokenizer_path
):
    texts = [*TOKENIZER_EDGE_CASES, TOKENIZER_EDGE_CASES[-1]]
    docs_df = make_documents(spark, texts).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1), "extra": F.lit(2)}
    )
    rows = collect_sorted(
        bpe.decode(bpe.encode(docs_df, tokenizer_path), tokenizer_path)
    )
    ids, decoded = library_round_trip(Tokenizer.from_file(tokenizer_path), texts)
    assert [row[1:] for row in rows] == [
        (*expected, 2) for expected in zip(texts, ids, decoded)
    ]
    assert bpe.round_trip(make_documents(spark, []), tokenizer_path).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_path):
    df = table(
        spark,
        [(0, None), (1, [0, None, -1, 10**6, 1])],
        "doc_id long, token_ids array<long>",
    )
    assert [row.decoded for row in collect_sorted(bpe.decode(df, tokenizer_path))] == [
        "",
        '! "',
    ]


def test_encodes_invalid_utf8_as_replacement_characters(spark, tokenizer_path):
    # The middle byte is intentionally invalid UTF-8.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    (ids,), _ = library_round_trip(Tokenizer.from_file(tokenizer_path), ["a\ufffdb"])
    assert bpe.encode(docs_df, tokenizer_path).select("token_ids").first()[0] == ids


def test_token_digests_hashes_ids_and_decoded_text(spark, small_dir, tokenizer_path):
    texts = [
        row.text for row in collect_sorted(read_table(spark, small_dir, "documents"))
    ]
    expected = [
        (
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for ids, decoded in zip(
            *library_round_trip(Tokenizer.from_file(tokenizer_path), texts)
        )
    ]
    assert [
        row[1:] for row in collect_sorted(token_digests(spark, small_dir))
    ] == expected
