"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reelscope.llm import privacy, queries
from reelscope.llm.privacy import ENTITY_RULES, find_personal_data, sanitise
from reelscope.llm.spans import Rule, mask_spans, find_spans, empty_spans, redact
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, final_plan, plan_metric
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    span_tuples,
    table,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_entities(text):
    entities = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(entities, key=lambda entity: entity[1])


def sanitise_texts(spark, texts, **options):
    return [
        row.text for row in sorted(sanitise(table(spark, texts), **options).collect())
    ]


def test_entities_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@x.y",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "1",
        "0025",
        "256",
        "1.2.3",
        "4242",
        "73105",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    docs = table(spark, texts)
    spans_df = docs.withColumn("spans", find_spans(docs.text, ENTITY_RULES))
    result = spans_df.withColumn(
        "blanked", mask_spans(spans_df.text, spans_df.spans)
    ).collect()
    assert {span.kind for row in result for span in row.spans} == set(PII_RULES)
    assert [span_tuples(row.spans) for row in result] == [
        reference_entities(text) for text in texts
    ]
    for row in result:
        masked_offsets = {i for span in row.spans for i in range(span.start, span.end)}
        assert row.blanked == "".join(
            " " if i in masked_offsets else character
            for i, character in enumerate(row.text)
        )


def test_redaction_handles_long_runs_and_many_entities(spark):
    docs = table(
        spark,
        [
            "7" * 300_000,
            "a" * 300_000 + " @",
            "x@" + "a." * 100_000 + "z",
            "😀10.0.0.1" * 20_000,
        ],
    )
    spans_df = docs.withColumn("spans", find_spans(docs.text, ENTITY_RULES))
    masked = [
        row[0]
        for row in spans_df.select(redact(spans_df.text, spans_df.spans)).collect()
    ]
    assert masked == ["7" * 300_000, "a" * 300_000 + " @", "[EMAIL]", "😀[IP]" * 20_000]


def test_identifying_terms_are_generalised_or_removed(spark):
    pii_texts = [
        "Write to Marchetti of Zyx at m@example.test",
        "M@Example.test is Marchetti, see Zyx",
    ]
    clean_texts = ["write to the market of a town, see what is at hand"] * 20
    assert sanitise_texts(spark, pii_texts + clean_texts) == [
        "Write to mar* of [REMOVED] at [EMAIL]",
        "[EMAIL] is mar*, see [REMOVED]",
        *clean_texts,
    ]


def test_identifying_term_is_masked_throughout_document(spark):
    filler = "write to the market, " * 5000
    pii_texts = [
        f"😀 MARCHETTI: {filler}Marchetti m@example.test {filler}marchetti",
        "m@example.test, Marchetti",
    ]
    assert sanitise_texts(spark, pii_texts + ["write to the market"] * 20)[:2] == [
        f"😀 mar*: {filler}mar* [EMAIL] {filler}mar*",
        "[EMAIL], mar*",
    ]


@pytest.mark.parametrize("copies", [1, 5])
def test_name_in_unique_or_duplicated_text_is_masked(spark, copies):
    clean_texts = ["nobody wrote from here"] * 20
    texts = ["Quillon wrote from q@example.test"] * copies + clean_texts
    assert (
        sanitise_texts(spark, texts)
        == ["[REMOVED] wrote from [EMAIL]"] * copies + clean_texts
    )


@pytest.mark.parametrize("n_near", [0, 3])
def test_name_far_from_email_address_is_masked(spark, n_near):
    filler = "write to the market " * 50
    pii_texts = ["Marchetti m@example.test"] * n_near + [
        f"Marchetti {filler}m@example.test"
    ] * 7
    masked = ["mar* [EMAIL]"] * n_near + [f"mar* {filler}[EMAIL]"] * 7
    assert sanitise_texts(spark, pii_texts + [filler] * 20) == masked + [filler] * 20


def test_entities_with_identical_document_sets_are_deduplicated(spark):
    emails = " ".join(f"member{i}@example.test" for i in range(200))
    docs = table(spark, [emails, emails, "member7@example.test"]).withColumnRenamed(
        "doc_id", "serial"
    )
    mentions = privacy._extract_mentions(
        docs.withColumn("entities", find_spans(docs.text, ENTITY_RULES))
    )
    assert sorted(mentions.select("serial", "n_entity").collect()) == [
        (0, 2),
        (0, 3),
        (1, 2),
        (1, 3),
        (2, 3),
    ]


def test_flagged_terms_match_pmi_reference(spark):
    rng, threshold = random.Random(2), 0.55
    words = [
        prefix + suffix
        for suffix in ("", "a", "bb", "ccc")
        for prefix in ("abc", "bcd", "cde", "def", "éfg", "xy")
    ]
    texts = [
        " ".join(rng.choices(words, [0.7**i for i in range(len(words))], k=6))
        for _ in range(120)
    ]
    for person in range(6):
        texts += [
            " ".join(rng.sample([f"<{person}>", words[-1 - 2 * person], *words[:5]], 6))
            for _ in range(5)
        ]

    doc_freq = Counter()
    cooccurrence_docs = defaultdict(set)
    entity_term_pairs = []
    for doc_id, text in enumerate(texts):
        masked_text = re.sub(r"<\d>", "   ", text)
        doc_freq.update(
            {form for term in masked_text.split() for form in (term, term[:3] + "*")}
        )
        for mention in re.finditer(r"<\d>", text):
            doc_freq[mention[0]] += 1
            for term in re.finditer(r"\w+", masked_text):
                entity_term_pairs.append((doc_id, mention[0], term))
                for form in (term[0], term[0][:3] + "*"):
                    cooccurrence_docs[mention[0], form].add(doc_id)

    def is_identifying(entity, form):
        information_content = math.log(len(texts) / doc_freq[entity])
        pmi = information_content + math.log(
            len(cooccurrence_docs[entity, form]) / doc_freq[form]
        )
        return pmi / information_content >= threshold

    expected = [
        (
            i,
            (
                "removed"
                if len(term[0]) <= 3 or is_identifying(entity, term[0][:3] + "*")
                else "generalised"
            ),
            *term.span(),
        )
        for i, entity, term in entity_term_pairs
        if is_identifying(entity, term[0])
    ]
    spans_df = find_personal_data(
        table(spark, texts), rules=[Rule("person", r"<\d>")], max_disclosure=threshold
    )
    flagged = [
        (row.doc_id, *span)
        for row in spans_df.collect()
        for span in span_tuples(row.spans)
        if span[0] != "person"
    ]
    assert sorted(flagged) == sorted(expected) and {
        kind for _, kind, *_ in flagged
    } == {"generalised", "removed"}
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", final_plan(spans_df))


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_term_counts_are_aggregated_before_shuffle(
    spark, configure, monkeypatch, max_broadcast_rows
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(privacy, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = (
        table(spark, ["The other, the theme"] * 500)
        .coalesce(2)
        .withColumn("entities", empty_spans())
    )
    counts = privacy._form_counts(
        docs, create_local_df(spark, [("the",), ("the*",)], "form string")
    )
    assert dict(counts.collect()).items() >= {("the", 500), ("the*", 500)}
    assert max(plan_metric(counts, "Exchange", "shuffleRecordsWritten")) <= 10


def test_edge_case_rows_preserve_schema_and_overlaps_are_masked_once(spark):
    rows = make_edge_case_rows("call +1 555 010 0199 or 10.0.0.1@example.test!")
    docs = with_clashing_columns(create_local_df(spark, rows, SCHEMA), "spans")
    result = sanitise(docs)
    assert result.dtypes == docs.dtypes
    masked = {rows[-1][1]: "[REMOVED] [PHONE] [REMOVED] [EMAIL]!"}
    collected = result.collect()
    assert_same_rows(
        [row[:2] for row in collected],
        [(i, masked.get(text, text)) for i, text in rows],
    )
    assert input_columns_preserved(collected)


def test_empty_table_and_an_entity_in_every_document(spark):
    assert sanitise_texts(spark, []) == []
    assert sanitise_texts(spark, ["ask a@example.test", "a@example.test, ask"]) == [
        "ask [EMAIL]",
        "[EMAIL], ask",
    ]


def test_sample_documents_have_the_expected_digests(
    spark, sample_dir, sample_documents
):
    expected = []
    for doc_id, document in sample_documents.items():
        entities = reference_entities(document["text"])
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in entities).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in entities) for kind in PII_RULES],
                digest,
            )
        )
    result = queries.personal_data_findings(spark, sample_dir).collect()
    assert sorted(row[:6] for row in result) == sorted(expected)
    assert all(bool(row.spans) == any(row[1:5]) for row in result)
