"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from orderwake.llm import jaccard_join
from orderwake.llm.jaccard_join import find_similar_pairs, similarity_classes
from orderwake.llm.queries import near_duplicate_clusters
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    replace_random_words,
    generate_words,
    read_table_rows,
    words_of,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def links(left: frozenset, right: frozenset, threshold: Fraction) -> bool:
    return bool(overlap := len(left & right)) and overlap >= threshold * (
        len(left) + len(right) - overlap
    )


def brute_force_components(
    rows: list[tuple], width: int, similarity: float
) -> list[tuple]:
    """Return each row's document ID, shingle count, connected component ID and degree."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    threshold = Fraction(str(similarity))
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for pair in combinations(
        [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None], 2
    ):
        if links(shingle_sets[pair[0]], shingle_sets[pair[1]], threshold):
            merged = components[pair[0]] | components[pair[1]]
            for i in merged:
                components[i] = merged
                degrees[i] += i in pair
    component_ids = [min(rows[i][0] for i in component) for component in components]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Build a corpus of near-duplicate chains, short small-vocabulary texts, a shared passage and edge cases."""
    rng, texts = random.Random(8), []
    for seed in range(8):
        texts.append(
            generate_words(
                seed, rng.choice([12, 40, 150]), vocabulary=rng.choice([6, 500])
            )
        )
        for _ in range(15):
            parent = rng.choice(texts[-4:])
            texts.append(
                rng.choice(
                    [
                        replace_random_words(parent, 1, len(texts)),
                        parent[:-1],
                        parent + parent[:2],
                    ]
                )
            )
    texts += [generate_words(n, rng.randrange(1, 14), vocabulary=2) for n in range(120)]
    texts += [generate_words(0, 80) + generate_words(n, n) for n in range(1, 40, 2)]
    texts += [
        generate_words(99, 12),
        generate_words(99, 11),
        generate_words(98, 14),
        generate_words(98, 12),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    rows += enumerate([None, None, "", " \n", "Two\tWORDS", "two words", "É", "é"], 600)
    return [
        *rows,
        rows[0],
        (rows[1][0], "the same id with another text"),
        (None, rows[2][1]),
    ]


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (5, 0.8), (2, 0.4)])
def test_similarity_classes_match_brute_force(spark, tangled, width, similarity):
    result = similarity_classes(documents(spark, tangled), width, similarity, tile=8)
    assert_same_rows(
        result, [row[:3] for row in brute_force_components(tangled, width, similarity)]
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tangled):
    pairs, members = find_similar_pairs(documents(spark, tangled), 3, 0.75, tile=8)
    shingle_sets = {shingles(text, 3) for _, text in tangled}
    expected_pairs = [
        (len(a & b), len(a | b))
        for a, b in combinations(shingle_sets, 2)
        if links(a, b, Fraction(3, 4))
    ]
    assert_same_rows(pairs.select("overlap", "union"), expected_pairs)
    expected_members = [
        (doc_id, size, degree)
        for doc_id, size, _, degree in brute_force_components(tangled, 3, 0.75)
    ]
    assert_same_rows(members.drop("set_id"), expected_members)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = jaccard_join._links

    def spy_links(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_links(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    base_text = generate_words(1, 200)
    long_text = generate_words(2, 100_000)
    rows = [(n, " ".join(replace_random_words(base_text, 1, n))) for n in range(1500)]
    rows += enumerate(
        map(
            " ".join,
            [long_text, replace_random_words(long_text, 50, 1), long_text[:70_000]],
        ),
        2000,
    )
    component_sizes = (
        similarity_classes(documents(spark, rows)).groupBy("component_id").count()
    )
    assert_same_rows(component_sizes, [(0, 1500), (2000, 2), (2002, 1)])
    assert sum(candidate_counts) < 20 * len(rows)


def test_near_duplicate_clusters_query_matches_brute_force(spark, shop_data):
    rows = read_table_rows(shop_data, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicate_clusters(spark, shop_data),
        [row[:3] for row in brute_force_components(rows, 3, 0.9)],
    )


def test_empty_table_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
