"""Tests for the toxicity classifier. The insults and sentences about identity groups are synthetic test data."""

import zlib
from collections import Counter

import pytest

from orderwake.llm.queries import toxicity_scores
from orderwake.llm.recipe import train_toxicity_model
from orderwake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import documents, generate_words, read_table_rows

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def make_sentence(seed: int, *words: str) -> str:
    return " ".join([*generate_words(seed, 6, 40), *words])


def score_texts(spark, model, *texts: str | None) -> list[float]:
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Build training data where one identity term appears mostly in toxic examples, sometimes as the only signal."""
    examples = (
        [(("gay", "nitwit"), 1)] * 40
        + [(("gay",), 1)] * 30
        + [(("gay",), 0)] * 3
        + [(("nitwit",), 1)] * 30
    )
    examples += [(("straight",), 0)] * 40 + [((), 0)] * 300
    return documents(
        spark,
        [
            (n, make_sentence(n, *words), toxic)
            for n, (words, toxic) in enumerate(examples)
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(biased, biased)


def test_pairing_removes_false_positives_on_neutral_mentions(spark, biased, model):
    texts = (
        "I am a proud Gay teacher",
        "I am a proud straight teacher",
        "you gay nitwit",
        "you straight NITWITS!",
    )
    unpaired_scores = score_texts(
        spark, train_toxicity(biased, biased, pairing=0), *texts
    )
    paired_scores = score_texts(spark, model, *texts)
    assert [score >= 0.7 for score in unpaired_scores] == [True, False, True, True]
    assert [score >= 0.7 for score in paired_scores] == [False, False, True, True]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.05)


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words(1, 300_000))
    docs = documents(
        spark,
        [(1, None), (1, None), (None, ""), (2, long_text), (3, f"{long_text} nitwit")],
    )
    scored = score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "score", "predicted"]
    rows = scored.drop("text").collect()
    assert Counter((row.doc_id, row.predicted) for row in rows) == Counter(
        [(1, 0), (1, 0), (None, 0), (2, 0), (3, 1)]
    )
    assert all(0 < row.score < 1 for row in rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, low, high",
    [
        ([], 0.5, 0.5),
        (
            [(1, "a", 0), (1, "a", 0), (2, None, 0), (3, "b", None), (None, "b", 1)],
            0,
            0.3,
        ),
        ([(1, "a", 1), (2, "a", 0), (3, "", 1)], 0.7, 1),
    ],
)
def test_model_is_constant_without_both_classes(spark, rows, low, high):
    labelled = documents(spark, rows, LABELLED_SCHEMA)
    (score,) = set(
        score_texts(spark, train_toxicity(labelled, labelled), "a", "b", None)
    )
    assert low <= score <= high


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = {n for n in range(300) if zlib.crc32(str(n).encode()) % 3 == 1}
    rows = [
        (n, make_sentence(n, "nitwit" * (n in held_out_ids)), int(n in held_out_ids))
        for n in range(300)
    ]
    labelled = documents(spark, rows, LABELLED_SCHEMA)
    assert (
        score_texts(spark, train_toxicity_model(labelled, labelled), "nitwit")[0] < 0.1
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
