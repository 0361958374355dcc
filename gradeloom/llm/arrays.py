"""NumPy tokenization and hashing utilities for tasks that process Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map word delimiters to a space. They produce the
# same tokens as ``text.WHITESPACE_TOKEN_PATTERN`` and ``text.ALPHANUMERIC_TOKEN_PATTERN``.
_BYTES = [bytes([code]) for code in range(256)]
WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
ALPHANUMERIC_TRANSLATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets for a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over 8-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        word_idx, block_idx = members(block_counts)
        offsets = self.starts[word_idx] + 8 * block_idx
        excess_bits = 8 * np.maximum(offsets + 8 - self.ends[word_idx], 0)
        uint64_view = np.ndarray(
            len(self.folded), "<u8", self.folded + bytes(8), strides=(1,)
        )
        block_hashes = splitmix64(
            splitmix64(uint64_view[offsets] << excess_bits.view(np.uint64)) + block_idx
        )
        return splitmix64(
            np.add.reduceat(block_hashes, sizes_to_offsets(block_counts)[:-1])
            + (self.ends - self.starts)
        )


@dataclass(frozen=True)
class TextBuffer:
    """Newline-terminated texts in one contiguous buffer. Text ``i`` starts at ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextBuffer:
        return cls(
            b"\n".join([*texts, b""]),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, translation: bytes) -> TokenizedTexts:
        """Tokenize the texts with ``WHITESPACE_TRANSLATION`` or ``ALPHANUMERIC_TRANSLATION``.

        Offsets refer to the original bytes.
        """
        normalized = self.data.translate(translation)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return TokenizedTexts(
            normalized, starts, ends, np.searchsorted(starts, self.bounds)
        )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = 1 << 18
) -> Iterator[tuple[slice, TextBuffer]]:
    """Split a batch of non-null binary texts into row chunks of about ``max_bytes``.

    This bounds the size of a task's working arrays and keeps them in the CPU cache. Individual
    texts are never split, so a long text produces an oversized chunk.
    """
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // max_bytes
    )
    for start, end in pairwise([*run_starts(chunk_ids).tolist(), len(texts)]):
        yield slice(start, end), TextBuffer.of(texts[start:end].to_pylist())


def rebatch_columns(
    chunks: Iterable[Sequence[np.ndarray]], batch_size: int = 1 << 20
) -> Iterator[list[np.ndarray]]:
    """Concatenate small chunks of aligned columns into batches of about ``batch_size`` rows."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk[0])
        if size >= batch_size:
            batch = list(map(np.concatenate, zip(*pending)))
            pending = []
            size = 0
            yield batch
    if size:
        yield list(map(np.concatenate, zip(*pending)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.view(np.uint64) + _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def count_hashes_by_group(
    group_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count hashes, truncated to 40 bits, per group. Group ids must be in ``[0, 2**23)``.

    Returns group id, hash and count arrays, sorted by group id and hash.
    """
    mask = (1 << 40) - 1
    keys, counts = count_values(group_ids << 40 | hashes & mask)
    return keys >> 40, keys & mask, counts


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort an integer array. Stable for small non-negative values.

    When there are enough unused bits, the indices are packed into the values, because a plain
    sort is several times faster than argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.view(np.uint64).max(initial=0)) >> 63 - index_bits:
        return np.argsort(values)
    return (
        np.sort(values << index_bits | np.arange(len(values))) & (1 << index_bits) - 1
    )


def sum_by_keys(keys: Sequence[np.ndarray], *values: np.ndarray) -> list[np.ndarray]:
    """Group by ``keys`` and return the sorted distinct key columns, then the summed values."""
    composite_key = keys[0]
    for key in keys[1:]:
        codes, uniques = pd.factorize(key, sort=True)
        composite_key = pd.factorize(composite_key, sort=True)[0] * len(uniques) + codes
    order = fast_argsort(composite_key)
    starts = run_starts(composite_key[order])
    first_indices = order[starts]
    return [key[first_indices] for key in keys] + [
        np.add.reduceat(v[order], starts) for v in values
    ]


def find(unique_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``unique_values``, or -1 if it is missing."""
    return pd.Index(unique_values).get_indexer(targets)


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices from :func:`find`, with zero for missing entries."""
    return np.append(values, 0)[indices]


def hash_word_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Hash each text's n-grams of ``width`` words. A shorter non-empty text is a single n-gram.

    Returns the hashes, concatenated in text order, and the n-gram count per text.
    """
    lengths = np.diff(bounds)
    pad_size = width - 1
    padded = np.insert(hashes, np.repeat(bounds[1:], pad_size), 0)
    ngram_hashes = splitmix64(padded[: len(padded) - pad_size])
    for offset in range(1, width):
        ngram_hashes = splitmix64(
            ngram_hashes + padded[offset : len(padded) - pad_size + offset]
        )
    counts = np.maximum(lengths - pad_size, np.minimum(lengths, 1))
    text_idx, ngram_idx = members(counts)
    return ngram_hashes[bounds[text_idx] + pad_size * text_idx + ngram_idx], counts
