"""Tests for word tokenization and fingerprinting, checked against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderwake.llm.batches import slice_texts_by_size
from orderwake.llm.spans import build_span_lists
from orderwake.llm.words import FingerprintSet, ngram_fingerprints, split_words
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", " ", "🪁", "abcdefgh", "x" * 31, " ", " ", "\n", "\t\r"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), max_size=6
)
deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(texts=TEXTS, width=st.integers(1, 5))
def test_fingerprints_are_equal_iff_ngrams_are_equal(texts, width):
    words = split_words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]

    _, starts = words.runs(width)
    ngrams = [
        tuple(word.decode() for word in words.spelled(start, width)) for start in starts
    ]
    assert ngrams == [
        ngram
        for tokens in map(words_of, texts)
        for ngram in zip(*[tokens[offset:] for offset in range(width)])
    ]
    fingerprints = ngram_fingerprints(words.fingerprints(), width)[starts].tolist()
    assert (
        len(set(zip(ngrams, fingerprints)))
        == len(set(ngrams))
        == len(set(fingerprints))
    )


def test_fingerprints_differ_by_ngram_length_despite_equal_halves():
    trigram_hashes, fourgram_hashes = (
        split_words(pa.array([text])).fingerprints() for text in ("a b c", "a b b c")
    )
    assert ngram_fingerprints(trigram_hashes, 3) != ngram_fingerprints(
        fourgram_hashes, 4
    )


def test_slices_contain_each_text_exactly_once():
    texts = pa.array(["ab", None, "c" * 50, "", "d", "efg", "h"])
    slices = [
        texts[batch_slice].to_pylist() for batch_slice in slice_texts_by_size(texts, 4)
    ]
    assert slices == [["ab", None, "c" * 50], ["", "d", "efg"], ["h"]]


def test_spans_merge_within_a_text_but_not_across_texts():
    words = split_words(pa.array(["a b c d e", "", "f g"]))
    assert build_span_lists(
        words, np.array([5, 3, 0, 2]), np.array([1, 2, 1, 2])
    ).to_pylist() == [
        [{"start": 0, "end": 1}, {"start": 2, "end": 5}],
        [],
        [{"start": 0, "end": 1}],
    ]


def test_fingerprint_set_matches_only_its_members():
    positions, member_indices = FingerprintSet([7, 2**63 + 5, 7]).find(
        np.array([5, 2**63 + 5, 7, 2**64 - 57], np.uint64)
    )
    assert (positions.tolist(), member_indices.tolist()) == ([1, 2], [1, 0])
    assert FingerprintSet([]).find(np.array([1], np.uint64))[0].tolist() == []
