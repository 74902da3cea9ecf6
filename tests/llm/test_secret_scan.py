"""Tests for secret scanning. All keys, passwords, accounts and hosts in this file are fake."""

import hashlib
import random
import re
from collections import Counter

from orderwake.llm.queries import secret_spans
from orderwake.llm.secret_scan import STRONG_DETECTOR_NAMES, scan_secrets
from tests.llm.corpus import documents, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
ACCESS_ID = "AKIA" + "MADEUP12" * 2
BARE_KEY = "MadeUp/Key" * 4


def strong_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_python_regex(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n\n",
        "🪁",
        "é",
        "AKIA",
        "ABCDEFG",
    ]
    fragments += ["0123abcd", "0123abcd", "token=", "user=bob", "ssh://a.example"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    spans_by_doc = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    assert sum(map(len, map(strong_spans, texts))) > 200
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span)
            for span in spans_by_doc[doc_id]
            if span.kind in STRONG_DETECTOR_NAMES
        ] == strong_spans(text), text


def test_weak_matches_require_nearby_complementary_match_in_same_paragraph(spark):
    cases = {
        "password=kite42": [],
        "user=robin at https://db.example": [],
        "password=kite42 token=kite43": [],
        BARE_KEY: [],
        "user=robin password=kite42": ["account", "short_assign"],
        "user=robin\n \npassword=kite42": [],
        "x\n\nhost: db.example:5432\npassword=kite42\n\nlogin=robin": [
            "host",
            "short_assign",
        ],
        f"{ACCESS_ID}\n{BARE_KEY} s3://bucket.example": ["access", "bare_key", "url"],
        f"user=robin{' ' * 200}password=kite42": ["account", "short_assign"],
        f"user=robin{' ' * 201}password=kite42": [],
        f"client_id: robin {'ab' * 400}": ["account", "hex"],
    }
    results = (
        scan_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert (
        dict(zip(cases, ([span.kind for span in row.spans] for row in results)))
        == cases
    )


def test_handles_edge_case_rows_and_text_with_many_matches(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, ACCESS_ID),
        (3, ACCESS_ID),
        (3, ACCESS_ID),
        (3, "other"),
    ]
    rows += [(4, "user=robin password=kite42 " * 10_000)]
    actual = Counter(
        (row.doc_id, len(row.spans))
        for row in scan_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1), (3, 0), (4, 20_000)]
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_spans_query_counts_and_hashes_strong_spans(spark, shop_data):
    rows_by_id = {row.doc_id: row for row in secret_spans(spark, shop_data).collect()}
    for doc_id, text in read_table_rows(shop_data, "documents", "doc_id", "text"):
        spans = strong_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in STRONG_DETECTOR_NAMES
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
