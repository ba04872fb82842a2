"""Chunk-level tokenization cache, so that a worker tokenizes each distinct word only once.

Text is split into chunks: a word with its leading whitespace, or the punctuation that follows a word. The tokenizer
must never produce a token that spans a chunk boundary. This holds for byte-level BPE with the usual pre-tokenization
patterns; ``require_chunk_safe`` checks it on a probe text.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanlens.llm.batches import iter_batch_slices
from loanlens.llm.ragged import Ragged
from loanlens.llm.words import hash_spans, is_whitespace

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_TOKENIZER_BYTES = 64 << 20

NEW_CHUNK_BYTES = 128 << 10
CHUNKS_PER_CALL = 32
CACHE_IDS, CACHE_SLOT_BITS = 6_000_000, 22

CLOSING_PUNCTUATION = b".,!?"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Smallest UTF-8 lead byte for U+0300 and above. Lower code points are never reordered or combined by normalization.
FIRST_COMBINING_BYTE = 0xCC
PROBE_TEXT = "A  probe's 1234 words.\n\nLines!\r\n\t- and,or... x?'s (é\u00a0 中) \n"


class ChunkCache:
    """Cache of token ids keyed by a 64-bit chunk hash. Cache misses are tokenized with ``encode_fn``.

    Each slot points to the latest entry that hashed to it. The cache is cleared once it exceeds ``CACHE_IDS``.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], Ragged]):
        self._encode_new = encode_fn
        self._slots = np.zeros(1 << CACHE_SLOT_BITS, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, np.int32)
        self._size = 1

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text yields an empty row."""
        if max(self._size, self._offsets[self._size]) > CACHE_IDS:
            self._slots[:], self._size = 0, 1
        chunks, text_offsets = split_into_chunks(texts)
        hashes = hash_spans(chunks.values, chunks.offsets[:-1], chunks.lengths)
        slots = (hashes >> 64 - CACHE_SLOT_BITS).view(np.int64)
        entries = self._slots[slots].astype(np.int64)

        misses = np.flatnonzero(self._hashes[entries] != hashes)
        new_chunks = chunks.to_texts().take(misses).dictionary_encode()
        entries[misses] = self._size + new_chunks.indices.to_numpy()
        for batch_slice in iter_batch_slices(new_chunks.dictionary, NEW_CHUNK_BYTES):
            self._append(self._encode_new(new_chunks.dictionary[batch_slice]))
        self._hashes[entries[misses]] = hashes[misses]
        self._slots[slots[misses]] = entries[misses]

        ids = Ragged(self._ids, self._offsets).take(entries)
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _append(self, ids: Ragged) -> None:
        n_cached_ids = self._offsets[self._size]
        self._ids = _write_to_buffer(self._ids, n_cached_ids, ids.values)
        self._offsets = _write_to_buffer(
            self._offsets, self._size, n_cached_ids + ids.offsets
        )
        self._hashes = _write_to_buffer(
            self._hashes, self._size, np.zeros(len(ids), np.uint64)
        )
        self._size += len(ids)


def split_into_chunks(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split texts into chunks. Return the bytes of each chunk, in order, and the chunk offsets of each text."""
    text_bytes = Ragged.from_arrow(texts)
    is_boundary = _chunk_boundary_mask(text_bytes.values)
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(text_bytes.values, boundaries), np.searchsorted(
        boundaries, text_bytes.offsets
    )


def join_chunks(chunks: pa.Array) -> tuple[list[str], np.ndarray]:
    """Concatenate chunks into short texts. Return the texts and the index of each text's first chunk.

    Tokenizing these is much cheaper than one call per chunk. Chunks are joined only at valid chunk boundaries, and
    only if Unicode normalization cannot shift those boundaries.
    """
    chunk_bytes = Ragged.from_arrow(chunks)
    isolate = chunk_bytes.reduce(np.maximum) >= FIRST_COMBINING_BYTE
    is_start = (
        ~_chunk_boundary_mask(chunk_bytes.values)[chunk_bytes.offsets[:-1]]
        | isolate
        | np.roll(isolate, 1)
    )
    is_start[::CHUNKS_PER_CALL] = True
    starts = np.flatnonzero(is_start)
    return (
        Ragged(
            chunk_bytes.values, chunk_bytes.offsets[np.append(starts, len(chunk_bytes))]
        )
        .to_texts()
        .to_pylist(),
        starts,
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON, validating that it is small enough to broadcast and safe to apply per chunk."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    require_chunk_safe(load_tokenizer(tokenizer_json))
    return tokenizer_json


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation, padding or post-processing, so that token offsets stay untrimmed."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def require_chunk_safe(tokenizer: Tokenizer) -> None:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def split_text(text: str) -> list[str]:
        return split_into_chunks(pa.array([text]))[0].to_texts().to_pylist()

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_boundary = any(
        token.rstrip or len(split_text(token.content)) > 1 for token in added_tokens
    )
    if spans_boundary or encode(PROBE_TEXT) != [
        token for chunk in split_text(PROBE_TEXT) for token in encode(chunk)
    ]:
        raise ValueError("this tokenizer makes tokens across the end of a word")


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte positions where whitespace follows a word or closing punctuation follows an ASCII letter."""
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    for byte in WIDE_SPACE_BYTES:
        is_boundary[2:] &= data[:-1] != byte
    lowercased = data[:-1] | 0x20
    is_punctuation = np.logical_or.reduce(
        [data[1:] == mark for mark in CLOSING_PUNCTUATION]
    )
    is_boundary[1:-1] |= (
        is_punctuation & (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    return is_boundary


def _write_to_buffer(
    buffer: np.ndarray, position: int, values: np.ndarray
) -> np.ndarray:
    """Write ``values`` at ``position`` and return the buffer, reallocating it if they do not fit."""
    end = position + len(values)
    if end > len(buffer):
        buffer, existing = np.empty(2 * end, buffer.dtype), buffer[:position]
        buffer[:position] = existing
    buffer[position:end] = values
    return buffer
