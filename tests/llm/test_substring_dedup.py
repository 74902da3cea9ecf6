"""Tests for substring deduplication, checked against a brute-force index of all n-grams."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderwake.llm.substring_dedup import (
    _leaves,
    _plan_prefixes,
    remove_duplicate_substrings,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, generate_words, words_of


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def enumerate_ngrams(words: list[str]) -> enumerate:
        return enumerate(zip(*[words[offset:] for offset in range(window)]))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_ngrams(words_of(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in rows):
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    return result


def collect_results(df) -> list[tuple]:
    def get_removed_positions(row) -> list[int]:
        return [position for span in row.repeats for position in range(*span)]

    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            get_removed_positions(row),
            words_of(row.text),
        )
        for row in df.collect()
    ]


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (7, 3), (50, 40)])
def test_dedup_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    passage = generate_words(0, 3 * window, vocabulary)
    word_lists = [
        generate_words(n, rng.randrange(2 * window + 9), vocabulary)
        for n in range(1, 90)
    ]
    for words in word_lists[::2]:
        start = rng.randrange(window + 1)
        insert_at = rng.randrange(len(words) + 1)
        words[insert_at:insert_at] = passage[
            start : start + rng.choice([window - 1, window, 2 * window])
        ]
    word_lists += [
        replace_random_words(passage, 1, 1),
        ["again"] * 4 * window,
        ["again"] * window,
        generate_words(-5, window + 3, 10**9) * 3,
    ]
    texts = [
        "".join(rng.choice([" ", "  ", "\n", "\t"]) + word for word in words)
        for words in word_lists
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [
        (300, None),
        (301, ""),
        rows[0],
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[0]),
        (2**62, texts[4]),
    ]
    assert_same_rows(
        collect_results(
            remove_duplicate_substrings(documents(spark, rows), window, group_leaves=40)
        ),
        brute_force_dedup(rows, window),
    )


def test_preserves_whitespace_and_does_not_truncate_long_texts(spark):
    long_text = generate_words(1, 200_000, 10**6)
    suffix = " ".join(long_text[-3:])
    rows = [
        (1, " ".join(long_text)),
        (2, f"  Title\n\n{suffix}\tÉté x  y\n"),
        (3, suffix.upper()),
        (4, suffix),
    ]
    result = (
        remove_duplicate_substrings(documents(spark, rows), window=3)
        .filter("doc_id > 1")
        .select("doc_id", "text")
    )
    assert_same_rows(
        result, [(2, "  Title\n\nÉté x  y\n"), (3, suffix.upper()), (4, "")]
    )


def test_skewed_prefix_is_extended_until_groups_are_balanced(spark):
    text = " ".join(f"the same old {word}" for word in generate_words(1, 5000, 10**6))
    passages = pa.table(
        {
            "doc_id": [1],
            "version": [0],
            "start": [0],
            "windows": [20_000 - 7],
            "text": [text],
        }
    )
    plan = _plan_prefixes(spark.createDataFrame(passages), window=8, group_leaves=500)
    assert (
        np.bincount(plan.groups_of(_leaves(passages.to_batches()[0], 8)["path"])).max()
        < 750
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
