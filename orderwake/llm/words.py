"""Vectorized word tokenization and 64-bit fingerprints of words and n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orderwake.llm.batches import sizes_to_offsets, concat_ranges, encode_utf8

# Lookup tables marking which bytes are part of a word. All non-ASCII bytes count as word bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` covers words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spelled(self, offset: int, count: int) -> tuple[bytes, ...]:
        """Return the raw bytes of `count` consecutive words, starting at word index `offset`."""
        starts = self.starts[offset : offset + count].tolist()
        ends = self.ends[offset : offset + count].tolist()
        return tuple(self.data[start:end] for start, end in zip(starts, ends))

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word n-gram within a single text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.bounds[:-1], ngram_counts
        )

    def fingerprints(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a fingerprint of each word, or of its first `stem_bytes` bytes, reading eight bytes at a time."""
        sizes = self.ends - self.starts
        if stem_bytes:
            sizes = np.minimum(sizes, stem_bytes)
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix_bits(
            lanes[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            lane = (
                lanes[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix_bits(hashes[pending] * _GOLDEN + lane)
            pending = pending[sizes[pending] > offset + 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(*self.spelled(index, 1)) for index in pending],
            np.uint64,
        )
        return hashes


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Tokenize each text into maximal sequences of `word_bytes`. A null text has no words."""
    encoded = encode_utf8(texts)
    data = b" ".join([b"", *encoded, b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in encoded])),
    )


def ngram_fingerprints(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Combine word fingerprints into one fingerprint for each complete n-gram of `width` words."""
    return next(
        hashes
        for ngram_size, hashes in doubling_fingerprints(fingerprints, width)
        if ngram_size == width
    )


def doubling_fingerprints(
    fingerprints: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(ngram_size, fingerprints)` for n-grams of 1, 2, 4, ... and finally `width` words."""
    ngram_size = 1
    yield ngram_size, fingerprints
    while ngram_size < width:
        step = min(ngram_size, width - ngram_size)
        ngram_size += step
        # The two halves may overlap, so only the size-specific odd multiplier distinguishes "a b c" from "a b b c".
        fingerprints = mix_bits(
            fingerprints[:-step] * (_GOLDEN + np.uint64(2 * ngram_size))
            + fingerprints[step:]
        )
        yield ngram_size, fingerprints


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values in place. Distinct values stay distinct."""
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


class FingerprintSet:
    """A sorted set of fingerprints. A low-bit lookup table rejects most non-members before the binary search."""

    def __init__(self, fingerprints: np.ndarray):
        self.prints = np.unique(np.asarray(fingerprints, np.uint64))
        self._seen = np.zeros(16 << len(self.prints).bit_length(), bool)
        self._seen[self._slots(self.prints)] = True

    def __len__(self) -> int:
        return len(self.prints)

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `fingerprints` and their corresponding indices in this set."""
        candidate_indices = np.flatnonzero(self._seen[self._slots(fingerprints)])
        member_indices = np.minimum(
            np.searchsorted(self.prints, fingerprints[candidate_indices]), len(self) - 1
        )
        is_match = self.prints[member_indices] == fingerprints[candidate_indices]
        return candidate_indices[is_match], member_indices[is_match]

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.int64) & (len(self._seen) - 1)
