"""All keys, passwords, accounts and addresses in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from reelscope.llm import queries
from reelscope.llm.credentials import find_secrets
from reelscope.llm.spans import redact
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, final_plan
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    span_tuples,
    table,
    with_clashing_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0Value/MadeUp1Value+MadeUp2Value"
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_high_confidence_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def scan_secrets(spark, texts, **options):
    return [
        span_tuples(row.spans)
        for row in sorted(find_secrets(table(spark, texts), **options).collect())
    ]


def test_high_confidence_findings_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        ": ",
        "AKIA",
        "X7" * 4,
        "0af" * 4,
        *'=" \n😀z',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    expected = [reference_high_confidence_findings(text) for text in texts]
    assert {kind for spans in expected for kind, *_ in spans} == set(
        HIGH_CONFIDENCE_RULES
    )
    assert [
        [span for span in spans if span[0] in HIGH_CONFIDENCE_RULES]
        for spans in scan_secrets(spark, texts)
    ] == expected


def test_low_confidence_candidates_require_supporting_match_in_same_scope(spark):
    cases = {
        f"just {FAKE_SECRET} alone": [],
        "user=alice host=db.example.test https://example.test/page": [],
        f"pwd=abc {FAKE_SECRET}": [],
        f"https://example.test/{FAKE_SECRET}": [],
        f"client_id={FAKE_SECRET}": [],
        f"{ACCESS_KEY} {FAKE_SECRET}": ["access", "opaque"],
        f"{ACCESS_KEY}\n \n{FAKE_SECRET}": ["access"],
        "user=alice\n[other]\npwd=abc": [],
        "[db]\nhost=db.example.test\nDB_USER=alice\npwd=abc\n\nuser=bob": [
            "host",
            "account",
            "passphrase",
        ],
        "login: alice, password: notreal1": ["account", "assign"],
        "see postgres://alice:notreal@db.example.test/shop": ["url", "userinfo"],
    }
    assert [
        [kind for kind, *_ in spans] for spans in scan_secrets(spark, cases)
    ] == list(cases.values())


def test_binned_interval_join_matches_brute_force(spark):
    rng, max_distance = random.Random(2), 25
    snippets = {
        "account": "user=" + "x" * 40,
        "host": "host=abc",
        "passphrase": "pwd=xyz",
        "break": "\n\n",
    }
    texts, expected = [], []
    for _ in range(200):
        text, candidates, scope = "", [], 0
        for kind in rng.choices(list(snippets), k=12):
            text += " " * rng.randint(1, 35)
            scope += kind == "break"
            candidates += (
                []
                if kind == "break"
                else [(kind, len(text), len(text) + len(snippets[kind]), scope)]
            )
            text += snippets[kind]

        def is_supporting_match(a, b):
            is_near = a[3] == b[3] and max(a[1] - b[2], b[1] - a[2]) <= max_distance
            return is_near and (a[0] == "passphrase") != (b[0] == "passphrase")

        texts.append(text)
        expected.append(
            [
                a[:3]
                for a in candidates
                if any(is_supporting_match(a, b) for b in candidates)
            ]
        )
    assert scan_secrets(spark, texts, reach=max_distance) == expected


def test_long_texts_are_scanned_without_truncation(spark):
    dense_spans, hex_spans, tail_spans = scan_secrets(
        spark,
        ["uid=abc pwd=xyz " * 10_000, "a" * 500_000, "😀 " * 300_000 + ACCESS_KEY],
    )
    assert len(dense_spans) == 20_000 and dense_spans[-1] == (
        "passphrase",
        159_992,
        159_999,
    )
    assert (hex_spans, tail_spans) == (
        [("hex", 0, 500_000)],
        [("access", 600_000, 600_020)],
    )


def test_edge_case_rows_are_preserved_and_can_be_redacted(spark):
    rows = make_edge_case_rows(f"key {ACCESS_KEY}, {FAKE_SECRET}.")
    spans_df = find_secrets(
        with_clashing_columns(create_local_df(spark, rows, SCHEMA), "spans")
    )
    result = spans_df.withColumn(
        "masked", redact(spans_df.text, spans_df.spans)
    ).collect()
    masked = {rows[-1][1]: "key [ACCESS], [OPAQUE]."}
    assert_same_rows(
        [(row.doc_id, row.masked) for row in result],
        [(i, masked.get(text, text)) for i, text in rows],
    )
    assert input_columns_preserved(result)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", final_plan(spans_df))


def test_empty_table_and_invalid_reach(spark):
    assert scan_secrets(spark, []) == []
    with pytest.raises(ValueError, match="reach"):
        scan_secrets(spark, [], reach=0)


def test_sample_documents_have_the_expected_digests(
    spark, sample_dir, sample_documents
):
    expected = []
    for doc_id, document in sample_documents.items():
        findings = reference_high_confidence_findings(document["text"])
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in findings).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[
                    sum(span[0] == kind for span in findings)
                    for kind in HIGH_CONFIDENCE_RULES
                ],
                digest,
            )
        )
    assert sorted(
        row[:5] for row in queries.secret_findings(spark, sample_dir).collect()
    ) == sorted(expected)
