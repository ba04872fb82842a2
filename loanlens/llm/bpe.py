"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words.

The symbols of all uncached words in a batch are stored in one flat array. Each merge pass looks up the rank of every
adjacent pair by binary search in the sorted pair keys, merges the lowest-ranked pair of every word at once, and removes
finished words from the working set. The ``tokenizers`` library runs only the normalizer and pre-tokenizer from the
tokenizer file, so its Unicode tables determine what counts as a letter.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString

from loanlens.llm.batches import add_columns, sanitize_utf8
from loanlens.llm.chunks import (
    ChunkCache,
    join_chunks,
    load_tokenizer,
    read_tokenizer_json,
)
from loanlens.llm.ragged import (
    Ragged,
    as_lists,
    as_structs,
    find_sorted,
    concat_ranges,
    run_offsets,
)
from loanlens.llm.words import code_points, sliding_reduce

# Byte-level vocabularies map these bytes to the same code point, and all others to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)), 0x100)
)

LONG_WORD_SYMBOLS = 256
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class MergeTable:
    """Lookup table of BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T
        keys = _pair_keys(left, right)
        # For duplicate pairs, use the rank of the last occurrence.
        self._keys, reversed_indices = np.unique(keys[::-1], return_index=True)
        self._ranks = (len(keys) - 1 - reversed_indices).astype(np.int32)
        self._no_rank = len(keys)

        # All occurrences of a pair can be merged in one pass unless a merge could create a lower-ranked pair.
        token_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(token_ranks, self._merged, np.arange(len(keys)))
        self._all_at_once = bool(
            np.all(
                np.maximum(token_ranks[left], token_ranks[right]) < np.arange(len(keys))
            )
        )

        token_lengths = {}
        for left_id, right_id, merged_id in merges.tolist():
            token_lengths[merged_id] = token_lengths.get(
                left_id, 1
            ) + token_lengths.get(right_id, 1)
        self._longest = max(token_lengths.values(), default=1)

    def apply(self, words: Ragged) -> Ragged:
        """Merge the symbols of each word until no merge rule applies."""
        symbols = words.values.copy()
        word_ids = words.owners
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks < self._no_rank
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            is_candidate = ranks == min_ranks
            if self._all_at_once and len(symbols) > LONG_WORD_SYMBOLS * (
                len(word_offsets) - 1
            ):
                is_candidate |= self._is_out_of_reach(ranks)
            merge_indices = self._disjoint(
                np.flatnonzero(is_active & is_candidate), word_ids
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            ranks[merge_indices] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]

            new_symbol_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate(
                [np.maximum(new_symbol_indices - 1, 0), new_symbol_indices]
            )
            ranks[stale_indices] = self._pair_ranks(symbols, word_ids, stale_indices)

        word_ids = np.concatenate(finished_word_ids)
        ordered_symbols = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return Ragged.from_lengths(
            ordered_symbols, np.bincount(word_ids, minlength=len(words))
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        right_indices = np.minimum(left_indices + 1, len(symbols) - 1)
        key_indices, found = find_sorted(
            self._keys, _pair_keys(symbols[left_indices], symbols[right_indices])
        )
        found &= (right_indices > left_indices) & (
            word_ids[left_indices] == word_ids[right_indices]
        )
        ranks = np.full(len(left_indices), self._no_rank, np.int32)
        ranks[found] = self._ranks[key_indices[found]]
        return ranks

    def _is_out_of_reach(self, ranks: np.ndarray) -> np.ndarray:
        """Flag pairs that have the lowest rank within the maximum token length and overlap no identical pair.

        No earlier merge can consume their symbols, so a very long word does not need a separate pass for each rank.
        """
        padded = np.pad(ranks, self._longest, constant_values=self._no_rank)
        is_local_min = (
            ranks == sliding_reduce(padded, 2 * self._longest + 1, np.minimum)
        ) & (ranks < self._no_rank)
        return (
            is_local_min & (ranks != np.roll(ranks, 1)) & (ranks != np.roll(ranks, -1))
        )

    def _disjoint(self, left_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select alternate pairs in overlaps like ``aaa``, or only each word's first pair if bulk merging is unsafe."""
        if not self._all_at_once:
            return left_indices[run_offsets(word_ids[left_indices])[:-1]]
        run_lengths = np.diff(run_offsets(left_indices - np.arange(len(left_indices))))
        return left_indices[concat_ranges(0, run_lengths) % 2 == 0]


class BpeTokenizer:
    """Byte-level BPE tokenizer loaded from tokenizer JSON. Lookup tables are built lazily on the worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        decoder = spec.get("decoder")
        if "merges" not in model or any(
            model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS
        ):
            raise ValueError(
                f"the model must be BPE without {', '.join(UNSUPPORTED_MODEL_OPTIONS)}"
            )
        if (
            "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or decoder
            and decoder["type"] != "ByteLevel"
        ):
            raise ValueError(
                "the pre-tokenizer, and the decoder if there is one, must be byte-level"
            )
        for token in spec["added_tokens"]:
            if (
                token["single_word"]
                or token["lstrip"]
                or token["normalized"]
                and spec["normalizer"]
            ):
                raise ValueError(
                    f"the added token {token['content']} must match literally"
                )
        self._definition = tokenizer_json
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._decodes_bytes = bool(decoder)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text to token ids without adding special tokens."""
        return self._cache.encode(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text. If the tokenizer has no decoder, join the tokens with spaces."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        tokens = as_lists(
            self._spellings.take(valid_ids.values.astype(np.int32)), valid_ids.offsets
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, pa.scalar(b" ")).view(pa.string())
        byte_strings = pc.binary_join(tokens, pa.scalar(b"")).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(
            _WordEncoder(self._definition, self._added, self._word_end).encode
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        vocab = json.loads(self._definition)["model"]["vocab"]
        id_to_bytes = {
            token_id: (
                token.translate(CODE_POINT_TO_BYTE).encode("latin-1")
                if self._decodes_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in self._added
        } | {token_id: token.encode() for token, token_id in self._added.items()}
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )


class _WordEncoder:
    """Encodes text chunks by splitting on added tokens, normalizing, pre-tokenizing and applying BPE merges."""

    def __init__(
        self, tokenizer_json: str, added_tokens: dict[str, int], end_of_word_suffix: str
    ):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))

        # Represent each added token as a one-character placeholder word, using code points after the byte alphabet.
        alphabet = [
            chr(code_point) for code_point in range(max(CODE_POINT_TO_BYTE) + 1)
        ]
        self._stand_ins = {
            token: chr(len(alphabet) + index)
            for index, token in enumerate(added_tokens)
        }
        self._inner, self._final = (
            np.array(
                [
                    *(vocab.get(char + suffix, -1) for char in alphabet),
                    *added_tokens.values(),
                ],
                np.int32,
            )
            for suffix in ("", end_of_word_suffix)
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        hf_tokenizer = load_tokenizer(
            json.dumps(spec | {"model": spec["model"] | {"vocab": {}, "merges": []}})
        )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

    def encode(self, chunks: pa.Array) -> Ragged:
        (texts, first_chunk_indices), chunk_offsets = (
            join_chunks(chunks),
            Ragged.from_arrow(chunks).offsets,
        )
        words, word_starts = [], []
        for text, byte_offset in zip(
            texts, chunk_offsets[first_chunk_indices].tolist()
        ):
            for segment in self._split_added(text):
                splits = self._words(segment)
                words += [word for word, _, _ in splits]
                word_starts += [byte_offset + span[0] for _, span, _ in splits]
                byte_offset += len(segment.encode())

        chars = Ragged.from_lengths(code_points("".join(words)), list(map(len, words)))
        symbols = self._inner[chars.values]
        last_char_indices = chars.offsets[1:] - 1
        symbols[last_char_indices] = self._final[chars.values[last_char_indices]]
        merged = self._table.apply(chars.with_values(symbols).where(symbols >= 0))
        return Ragged(
            merged.values, merged.offsets[np.searchsorted(word_starts, chunk_offsets)]
        )

    def _words(self, segment: str) -> list[tuple]:
        """Pre-tokenize a segment into words in the byte-level alphabet, each with its original byte span."""
        if segment in self._stand_ins:
            return [(self._stand_ins[segment], (0, len(segment.encode())), None)]
        text = PreTokenizedString(segment)
        if self._normalizer:
            text.normalize(self._normalizer.normalize)
        self._pre_tokenizer.pre_tokenize(text)
        return text.get_splits("original", "byte")


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column that encodes the full text, without adding special tokens, truncating or padding.

    Null or empty text yields an empty array, and invalid UTF-8 bytes are treated as replacement characters. Special
    tokens that appear in the text are encoded as their ids. Rows are processed independently, with no shuffle.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        return as_structs(token_ids=tokenizer_bc.value.encode(texts).to_lists())

    return add_columns(
        docs, sanitize_utf8(text_col), encode_batch, "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, keeping special tokens. Null and unknown ids are skipped, and a null array yields empty text."""
    tokenizer_bc = _broadcast_tokenizer(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(Ragged.from_arrow(ids))

    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one pass to show each text as the model will see it."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return as_structs(
            token_ids=ids.to_lists(), decoded=tokenizer_bc.value.decode(ids)
        )

    return add_columns(
        docs,
        sanitize_utf8(text_col),
        round_trip_batch,
        "token_ids array<int>, decoded string",
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        BpeTokenizer(read_tokenizer_json(tokenizer_path))
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
