"""Tests for the corpus pipeline on a synthetic corpus with toxic text, duplicates and benchmark contamination."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import documents, replace_random_words, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION_WORDS = generate_words(-1, 20, 10**6)
TOXIC = set(range(0, 150, 5))
COPIES = {200, 201, 202}
LEAKED = {210}
INTERNAL_COLUMN_NAMES = (
    "rows stays place score component_id n_hit quality copies epoch matrix".split()
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: generate_words(n, 120) + ["nitwit"] * (n in TOXIC) for n in range(150)}
    texts |= {
        200: texts[1],
        201: replace_random_words(texts[2], 1, 1),
        202: replace_random_words(texts[2], 2, 2),
        203: replace_random_words(texts[3], 30, 3),
    }
    # Document 204 copies a toxic document minus the insult. The original is filtered first, so deduplication keeps it.
    texts |= {
        204: texts[5][:-1],
        210: generate_words(210, 50) + QUESTION_WORDS[3:15],
        211: generate_words(211, 50) + QUESTION_WORDS[:9],
    }
    rows = [
        (doc_id, " ".join(words), "en", f"s{doc_id % 4}", 0)
        for doc_id, words in texts.items()
    ]
    rows += [
        rows[4],
        (220, None, None, None, None),
        (221, "", "en", None, 0),
        (None, "no id", "en", "s1", 5),
    ]
    rows += [(222, " ".join(generate_words(222, 3000)), "en", "s0", 0)]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, n % 2, int(n in TOXIC)) for n in range(130)] + [(220, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = spark.createDataFrame(
        [(1, " ".join(QUESTION_WORDS))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def record_and_run(spark, docs, sf_dir):
            stage_inputs[name] = docs.columns, Counter(
                row.doc_id for row in docs.collect()
            )
            return stage(spark, docs, sf_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, corpus).collect()

    columns, (raw, non_toxic, deduplicated, decontaminated, mixed) = zip(
        *stage_inputs.values()
    )
    assert all(names == columns[0] for names in columns)
    assert raw == non_toxic + Counter(TOXIC)
    assert non_toxic == deduplicated + Counter([4, *COPIES])
    assert deduplicated == decontaminated + Counter(LEAKED)
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert (
        Counter(
            doc_id
            for row in packed
            for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
            if offset == 0
        )
        == mixed
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_handles_empty_input(spark, corpus, stage):
    assert stage(spark, documents(spark, [], SCHEMA), corpus).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_input_columns_do_not_collide_with_internal_columns(spark, corpus, name, stage):
    rows = [
        (1, "one two", "en", "s0", 7),
        (2, "three four", None, "s0", None),
        (None, "five six", "en", "s0", 8),
    ]
    docs = documents(spark, rows, SCHEMA).withColumns(
        {column: lit(column) for column in INTERNAL_COLUMN_NAMES}
    )
    result = stage(spark, docs, corpus)
    if name == "packing":
        assert Counter(
            doc_id for row in result.collect() for doc_id in row.doc_ids
        ) == Counter([1, 2, None])
    else:
        assert result.columns == docs.columns
        assert set(result.collect()) == set(docs.collect())


def test_duplicate_ids_keep_one_row_per_text_or_are_dropped_together(spark, corpus):
    expected = [
        (1, "first"),
        (3, "first"),
        (3, "second"),
        (4, None),
        (5, None),
        (None, "first"),
    ]
    docs = documents(
        spark,
        [*expected, *expected, (2, "first"), (2, "first"), (6, "second")],
        "doc_id long, text string",
    )
    result = corpus_pipeline.drop_near_copies(spark, docs, corpus).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
