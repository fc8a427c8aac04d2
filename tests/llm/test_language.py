import random
import zlib
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from reelscope.llm import language, queries
from reelscope.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from reelscope.storage.frames import create_local_df
from tests.helpers import final_plan, collect_tuples
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    random_prose,
    table,
    with_clashing_columns,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "ru": "абвгдежз"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (lang, random_prose(rng, 40, letters))
        for lang, letters in ALPHABETS.items()
        for _ in range(rng.randint(5, 15))
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_examples = [(None, "unlabelled"), ("zz", None), ("zz", "123")]
    return fit_language_model(
        create_local_df(spark, examples + invalid_examples, LABELLED_SCHEMA)
    )


def reference_bucket_counts(text):
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        state = 1
        for character in padded[start : start + 3]:
            state = (state ^ (state >> 15) ^ ord(character)) * 0x9E3779B1 % 2**32
            counts[state >> 16] += 1
    return counts


def test_sparse_blocks_sum_to_reference_ngram_counts():
    texts = ["", "Ab", random_prose(random.Random(2), 25_000), "😀é", "x"]
    bucket_counts = [Counter() for _ in texts]
    for block in language.ngram_counts(pa.array(texts)):
        for text_index, bucket, count in zip(*block):
            bucket_counts[text_index][bucket] += count
    assert bucket_counts == [reference_bucket_counts(text) for text in texts]


def test_posteriors_match_naive_bayes_reference(spark, examples, model):
    counts = {
        lang: sum(
            (
                reference_bucket_counts(text)
                for label, text in examples
                if label == lang
            ),
            Counter(),
        )
        for lang in ALPHABETS
    }
    seen = set().union(*counts.values())
    priors = Counter(lang for lang, _ in examples)
    for row in identify_language(
        table(spark, ["ef", "gh e", "h", "ж"]), model
    ).collect():
        joint = {}
        for lang, lang_counts in counts.items():
            total = lang_counts.total() + 0.1 * len(seen)
            likelihoods = [
                ((lang_counts[b] + 0.1) / total) ** n
                for b, n in reference_bucket_counts(row.text).items()
                if b in seen
            ]
            joint[lang] = priors[lang] * np.prod(likelihoods)
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    text = (
        random_prose(rng, 30_000, ALPHABETS["aa"])
        + " "
        + random_prose(rng, 90_000, ALPHABETS["ru"])
    )
    assert identify_language(table(spark, [text]), model).first().lang_pred == "ru"


def test_edge_case_rows_are_classified_without_shuffle(spark, model):
    rows = make_edge_case_rows("abba cabbed")
    result = identify_language(
        with_clashing_columns(
            create_local_df(spark, rows, SCHEMA), "SCORE", "lang_pred"
        ),
        model,
    )
    predictions = result.collect()
    assert (
        [row[:2] for row in predictions] == rows
        and input_columns_preserved(predictions)
        and "SCORE" not in result.columns
    )
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred in ALPHABETS and 0 < row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )
    assert "Exchange" not in final_plan(result)


def test_tie_resolves_alphabetically_and_is_filtered_out(spark):
    tied_model = fit_language_model(
        create_local_df(spark, [("y", "same"), ("x", "same")], LABELLED_SCHEMA)
    )
    assert identify_language(table(spark, ["same"]), tied_model).first()[-2:] == (
        "x",
        0.5,
    )
    assert identify_language(
        table(spark, ["same"]), replace(tied_model, languages_per_pass=1)
    ).first()[-2:] == ("x", 0.5)
    assert filter_by_language(table(spark, ["same"]), tied_model).isEmpty()


def test_filter_keeps_only_requested_languages(spark, model):
    docs = table(spark, ["abba cabbed", "баба ежа", None, "42"])
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0, 1]
    assert collect_tuples(filter_by_language(docs, model, wanted=["ru"])) == [
        (1, "баба ежа")
    ]


def test_empty_tables(spark, model):
    empty_model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(identify_language(table(spark, ["abc"]), empty_model)) == [
        (0, "abc", "und", 0)
    ]
    assert identify_language(table(spark, []), model).isEmpty()


def test_multi_pass_predictions_match_single_pass(spark, model):
    docs = with_clashing_columns(
        table(spark, ["ef", "gh e", "h", "ж", "kill", "42", None])
    )
    single_pass = sorted(identify_language(docs, model).collect())
    multi_pass = sorted(
        identify_language(docs, replace(model, languages_per_pass=1)).collect()
    )
    assert [row[:-1] for row in multi_pass] == [row[:-1] for row in single_pass]
    assert [row.score for row in multi_pass] == pytest.approx(
        [row.score for row in single_pass], rel=1e-6
    )


def test_model_supports_over_1000_languages(spark):
    rows = [
        (f"l{i:04}", (chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i)) * 5)
        for i in range(1100)
    ]
    docs = create_local_df(spark, rows, LABELLED_SCHEMA).coalesce(1)
    result = identify_language(docs, fit_language_model(docs)).collect()
    assert len(result) == len(rows) and all(row.lang_pred == row.lang for row in result)


def test_filtering_scores_each_text_once(spark, model):
    plan = final_plan(filter_by_language(table(spark, ["abba"]), model))
    assert plan.count("map_slices(") == 1


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_documents):
    result = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert (
        fmean(
            row.lang_pred == sample_documents[row.doc_id]["lang"]
            for row in result
            if row.held_out
        )
        >= 0.97
    )
