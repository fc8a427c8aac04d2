import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from reelscope.llm import queries
from reelscope.llm.boosting import fit_forest
from reelscope.llm.quality import (
    REPORTED_STATISTICS,
    fit_quality_model,
    score_quality,
    filter_by_quality,
)
from reelscope.storage.frames import create_local_df
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    random_prose,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (*metrics, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words))


def reported_metrics(row):
    return tuple(row[name] for name in (*REPORTED_STATISTICS, "base_failed"))


@pytest.fixture(scope="module")
def noisy_examples():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, size=(3000, 3))
    signal = (
        features[:, 0]
        + 0.5 * np.sin(9 * features[:, 0])
        - features[:, 1]
        + 2 * features[:, 2] ** 2
        - 0.6
    )
    return features, (signal + rng.normal(0, 0.2, 3000) > 0).astype(float)


def test_forest_respects_monotonic_constraints(noisy_examples):
    features, labels = noisy_examples

    def margin_deltas(forest, feature_index):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-1.2, 1.2, 50), 100)
        return np.diff(forest.margins(grid).reshape(100, 50))

    constrained, unconstrained = (
        fit_forest(features[1000:], labels[1000:], directions)
        for directions in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        margin_deltas(constrained, 0).min() >= -1e-12
        and margin_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        margin_deltas(unconstrained, 0).min() < -0.1
        and margin_deltas(constrained, 2).min()
        < 0
        < margin_deltas(constrained, 2).max()
    )
    assert (
        np.mean((constrained.probabilities(features[:1000]) > 0.5) == labels[:1000])
        > 0.85
    )


def test_vectorized_scoring_matches_tree_traversal(noisy_examples):
    forest = fit_forest(*noisy_examples, [1, -1, 0], n_trees=8, depth=5)

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            forest.left[node] + (row[forest.feature[node]] > forest.threshold[node]),
            row,
        )

    rows = noisy_examples[0][:200]
    expected = [
        forest.bias + sum(traverse(root, row) for root in forest.roots) for row in rows
    ]
    assert forest.margins(rows) == pytest.approx(expected)


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = random.Random(2)
    fragments = ["a", "b ", "A", " ", "\n", "\r\n", "#", "é|", "\xa0"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)
    ]
    unique = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique,
            unique[1:],
            unique[:25] + ["x"] * 25,
            unique[:24] + ["x"] * 26,
        )
    ]
    rows = make_edge_case_rows(
        random_prose(rng, 60_000) * 7, *fuzzed_texts, *boundary_texts
    )
    docs = with_clashing_columns(
        create_local_df(spark, rows, SCHEMA), "kept", "n_words"
    )
    model = fit_quality_model(docs, create_local_df(spark, [], LABEL_SCHEMA))

    result = score_quality(docs, model).collect()
    assert [(row.doc_id, *reported_metrics(row)) for row in result] == [
        (i, *reference_base_metrics(text)) for i, text in rows
    ]
    assert all(
        row.kept != row.base_failed for row in result
    ) and input_columns_preserved(result)
    assert [
        row.doc_id
        for row in filter_by_quality(table(spark, boundary_texts), model).collect()
    ] == [0, 2]
    assert score_quality(table(spark, []), model).collect() == []


def test_model_rejects_low_quality_documents_that_pass_base_rules(spark):
    rng = random.Random(3)
    # Every other text is deliberately corrupted.
    texts = [
        random_prose(rng, 80).replace(" ", "### ") if i % 2 else random_prose(rng, 80)
        for i in range(120)
    ]
    labels = [(i, 1 - i % 2) for i in range(60)] + [
        (1, 1),
        (61, None),
        (None, 1),
        (999, 0),
    ]
    docs = table(spark, texts)
    model = fit_quality_model(
        docs.union(docs), create_local_df(spark, labels, LABEL_SCHEMA), max_rows=40
    )
    assert collect_tuples(filter_by_quality(docs, model)) == list(enumerate(texts))[::2]


def test_model_predicts_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    )
    held_out = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    for label in (0, 1):
        assert (
            fmean(
                (row.quality_score >= 0.5) == label
                for row in held_out
                if row.quality == label
            )
            >= 0.9
        )


def test_sample_document_metrics_match_reference(spark, sample_dir, sample_documents):
    result = queries.quality_verdicts(spark, sample_dir).collect()
    expected = {
        doc_id: reference_base_metrics(document["text"])
        for doc_id, document in sample_documents.items()
    }
    assert {row.doc_id: reported_metrics(row) for row in result} == expected
    assert {(row.base_failed, row.kept) for row in result} == {
        (True, False),
        (False, False),
        (False, True),
    }
