"""Tests for benchmark contamination detection, checked against a brute-force sliding window search."""

import random
import re

import pytest

from orderwake.llm.decontamination import find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import ascii_lower, documents, generate_words

ITEM_SCHEMA = "item_id long, text string"

parametrize_broadcast_or_join = pytest.mark.parametrize(
    "max_sent_bytes", [10_000_000, 0], ids=["sent", "joined"]
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int, shingle: int, containment: float
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window, len(item_words))
        width = min(shingle, length)
        for item_window in (
            item_words[i : i + length]
            for i in range(len(item_words) - length + 1)
            if item_words
        ):
            for start in range(len(words) - length + 1):
                doc_window = words[start : start + length]
                matches = [
                    item_window[i : i + width] == doc_window[i : i + width]
                    for i in range(length - width + 1)
                ]
                if sum(matches) >= containment * len(matches):
                    matched_positions.update(range(start, start + length))
                    item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        len(matched_positions),
        sorted(item_ids - {None}),
    )


def collect_results(result) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.spans for i in range(*span)],
            row.n_hit,
            row.item_ids,
        )
        for row in result.collect()
    ]


@parametrize_broadcast_or_join
@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_contamination_matches_brute_force(spark, containment, max_sent_bytes):
    rng = random.Random(5)

    def generate_text(length: int) -> str:
        words = rng.choices(["a", "A", "b", "É", "7"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, generate_text(rng.randrange(3, 14))) for n in range(14)]
    items += [
        items[0],
        (14, items[1][1]),
        (None, generate_text(4)),
        (15, None),
        (16, " ?! "),
        (17, "Lone"),
        (18, "two words"),
    ]
    rows = [(n, generate_text(rng.randrange(70))) for n in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (None, "a lone word"),
        (202, "two"),
        (203, "words"),
        (204, items[2][1]),
    ] * 2
    rows += [(204, "TWO-words")]
    result = find_contamination(
        documents(spark, rows),
        documents(spark, items, ITEM_SCHEMA),
        window=6,
        shingle=2,
        containment=containment,
        max_sent_bytes=max_sent_bytes,
    )
    assert_same_rows(
        collect_results(result),
        [
            (doc_id, *brute_force_contamination(text, items, 6, 2, containment))
            for doc_id, text in rows
        ],
    )


@parametrize_broadcast_or_join
def test_detects_passage_at_end_of_long_document(spark, max_sent_bytes):
    item_words = generate_words(2, 12)
    docs = documents(
        spark,
        [
            (1, " ".join(generate_words(1, 400_000) + item_words[1:])),
            (2, " ".join(item_words[:9])),
        ],
    )
    items = documents(
        spark, [("q-1", " ".join(item_words))], "item_id string, text string"
    )
    result = find_contamination(docs, items, max_sent_bytes=max_sent_bytes)
    assert_same_rows(
        collect_results(result),
        [(1, 400_011, list(range(400_000, 400_011)), 11, ["q-1"]), (2, 9, [], 0, [])],
    )


def test_scans_corpus_three_times_for_large_benchmark(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    prefix = generate_words(0, 10)
    items = [(n, " ".join(prefix + generate_words(n, 20))) for n in range(1, 201)]
    docs = documents(
        spark,
        [
            (1, " ".join(prefix)),
            (2, " ".join(generate_words(7, 20))),
            (3, " ".join(generate_words(999, 20))),
        ],
    )
    instrumented_docs = docs.select("doc_id", "text").mapInArrow(
        count_rows_read, "doc_id long, text string"
    )
    result = find_contamination(
        instrumented_docs, documents(spark, items, ITEM_SCHEMA), max_sent_bytes=1000
    )
    assert {row.doc_id: row.item_ids for row in result.collect()} == {
        1: list(range(1, 201)),
        2: [7],
        3: [],
    }
    assert rows_read.value == 3 * docs.count()


@parametrize_broadcast_or_join
def test_handles_empty_tables_and_items_without_words(spark, max_sent_bytes):
    def run_detection(rows: list[tuple], items: list[tuple]) -> list[tuple]:
        docs = documents(spark, rows)
        benchmark = documents(spark, items, ITEM_SCHEMA)
        return collect_results(
            find_contamination(docs, benchmark, max_sent_bytes=max_sent_bytes)
        )

    assert (
        run_detection([(1, "a b")], [])
        == run_detection([(1, "a b")], [(1, "?!")])
        == [(1, 2, [], 0, [])]
    )
    assert run_detection([], [(1, "a b")]) == []
