"""End-to-end pipeline tests on a corpus with injected defects. The low-quality text and PII are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelscope.storage.frames import create_local_df, write_table
from tests.llm.corpus import (
    input_columns_preserved,
    random_prose,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def masked(text, other_texts):
    """Return the expected redaction of a small corpus's only text with PII. Words unique to it count as identifying."""
    text = text.replace("a@example.test", "[EMAIL]").replace("10.0.0.1", "[IP]")
    known_words = {
        word for other in other_texts for word in re.findall("[a-z]+", other)
    }
    prefixes = {word[:3] for word in known_words}

    def mask(match):
        word = match[0]
        if word in known_words:
            return word
        return word[:3] + "*" if len(word) > 3 and word[:3] in prefixes else "[REMOVED]"

    return re.sub("[a-z]+", mask, text)


def test_each_stage_removes_exactly_its_injected_defects(
    spark, tmp_path, tokenizer_path
):
    rng = random.Random(1)
    clean = {i: random_prose(rng, 120) for i in range(30)} | {
        30: random_prose(rng, 40_000),
        None: random_prose(rng, 120),
    }
    pii_texts = {40: random_prose(rng, 100) + " mail a@example.test or 10.0.0.1"}
    non_alphabetic = {50: None, 51: "", 52: "1 2 3"}
    low_quality = {
        60 + i: random_prose(rng, 120).upper().replace(" ", "!! ") for i in range(12)
    } | {72: "too short"}
    duplicates = {80: clean[0], 81: clean[1] + " extra"}
    texts = clean | pii_texts | non_alphabetic | low_quality | duplicates
    rows = [
        (i, text, None if i == 2 else "en", None, text and len(text) or None)
        for i, text in texts.items()
    ]
    labels = (
        [(i, 1) for i in range(15)] + [(i, 0) for i in range(60, 68)] + [(20, None)]
    )
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = with_clashing_columns(
        create_local_df(spark, rows + rows[3:4], SCHEMA), "kept", "score", "spans"
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes and input_columns_preserved(output_rows)
        doc_ids_by_stage.append({row.doc_id for row in output_rows})
    removed = [
        before - after
        for before, after in zip([set(texts), *doc_ids_by_stage], doc_ids_by_stage)
    ]
    assert removed == [set(non_alphabetic), set(low_quality), set(duplicates), set()]

    expected = clean | {40: masked(pii_texts[40], clean.values())}
    assert len(output_rows) == len(expected) and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    ids_by_doc = defaultdict(dict)
    for sequence in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect():
        assert (
            sequence.doc_ids == [piece.doc_id for piece in sequence.pieces]
            and sequence.n_tokens <= 1024
        )
        for piece in sequence.pieces:
            ids_by_doc[piece.doc_id][piece.start] = np.frombuffer(sequence.ids, "<u4")[
                piece.offset :
            ][: piece.length]
    decode = Tokenizer.from_file(tokenizer_path).decode
    assert {
        i: decode(np.concatenate([pieces[start] for start in sorted(pieces)])[:-1])
        for i, pieces in ids_by_doc.items()
    } == expected


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(spark):
    docs = create_local_df(
        spark,
        [(i, text, None, None, None) for i, text in enumerate(["words", "42", None])],
        SCHEMA,
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == ["words"]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name, schema in {"documents": SCHEMA, "labels": LABEL_SCHEMA}.items():
        create_local_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_most_sample_documents_are_packed_into_full_sequences(
    spark, sample_dir, sample_documents
):
    sequences = corpus_pipeline.run(spark, sample_dir).collect()
    texts = [
        sample_documents[i]["text"]
        for i in {i for sequence in sequences for i in sequence.doc_ids}
    ]
    assert 0.6 * len(sample_documents) < len(texts) == len(set(texts))
    assert np.mean([sequence.n_tokens for sequence in sequences]) == pytest.approx(
        1024, rel=0.01
    )
