"""Sliding windows and shingles over benchmark items, and the containment rule for matching them to passages."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderwake.llm.batches import concat_ranges
from orderwake.llm.words import ALPHANUMERIC, Words, ngram_fingerprints, split_words

# Looks up an array of fingerprints and returns the positions of the matches and their shingle ids.
ShingleLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Containment:
    """Rule for matching a passage against a window of up to `window` words.

    A shingle is an n-gram of `shingle` words. A passage contains a window if at least the fraction `share` of the
    window's shingles appear in it at the same offsets.
    """

    window: int
    shingle: int
    share: Fraction

    @classmethod
    def of(cls, window: int, shingle: int, share: float) -> "Containment":
        if not (0 < shingle <= window and 0 < share <= 1):
            raise ValueError(
                "shingle must be from 1 to window, and containment above 0 and at most 1"
            )
        return cls(window, shingle, Fraction(share).limit_denominator())

    def widths(self, window_lengths: np.ndarray) -> np.ndarray:
        """Return the shingle width, in words, for each window length."""
        return np.minimum(window_lengths, self.shingle)

    def sizes(self, window_lengths: np.ndarray) -> np.ndarray:
        """Return the number of shingles for each window length."""
        return window_lengths - self.widths(window_lengths) + 1

    def spare(self, shingle_counts: np.ndarray | int) -> np.ndarray | int:
        """Return the number of mismatched shingles allowed. A window's prefix length is this number plus one."""
        return (
            shingle_counts
            * (self.share.denominator - self.share.numerator)
            // self.share.denominator
        )

    def windows(self, items: Words) -> Iterator[tuple[int, int, tuple[bytes, ...]]]:
        """Yield the item index, start position and words of each sliding window."""
        for item_idx, (start, n_words) in enumerate(
            zip(items.bounds.tolist(), items.counts.tolist())
        ):
            length = min(n_words, self.window)
            item_words = items.spelled(start, n_words)
            for offset in range(n_words - length + 1 if n_words else 0):
                yield item_idx, start + offset, item_words[offset : offset + length]

    def shingles(
        self, words: Words, window_starts: np.ndarray, window_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the shingle fingerprints of the given windows, concatenated in window order."""
        counts = self.sizes(window_lengths)
        word_fingerprints = words.fingerprints()
        starts = concat_ranges(window_starts, counts)
        widths = np.repeat(self.widths(window_lengths), counts)
        fingerprints = np.zeros(len(starts), np.uint64)
        for width in np.unique(self.widths(window_lengths)).tolist():
            fingerprints[widths == width] = ngram_fingerprints(
                word_fingerprints, width
            )[starts[widths == width]]
        return fingerprints

    def holds(self, window: tuple[bytes, ...], passage: tuple[bytes, ...]) -> bool:
        """Check whether a passage contains a window of the same length, comparing words rather than fingerprints."""
        width = min(len(window), self.shingle)
        n_shingles = len(window) - width + 1
        mismatches = (
            window[i : i + width] != passage[i : i + width] for i in range(n_shingles)
        )
        return window == passage or sum(mismatches) <= self.spare(n_shingles)


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize into runs of ASCII alphanumeric or non-ASCII characters."""
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def find_shingles(
    words: Words, widths: Sequence[int], lookup: ShingleLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and ids of the shingles of the given widths that `lookup` matches."""
    fingerprints = words.fingerprints()
    matches = [np.zeros((2, 0), np.int64)]
    for width in widths:
        positions, shingle_ids = lookup(ngram_fingerprints(fingerprints, width))
        within_text = positions + width <= words.bounds[words.text_of(positions) + 1]
        matches.append(np.stack([positions, shingle_ids])[:, within_text])
    return tuple(np.concatenate(matches, axis=1))
