"""Quality filtering using two fixed rules, followed by boosted trees over document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.batches import (
    Words,
    apply_kernel,
    to_arrow_text,
    flatten_bytes,
    to_struct_array,
    factorize_rows,
)
from reelscope.llm.boosting import Forest, fit_forest
from reelscope.llm.rows import unwrap_row, wrap_row
from reelscope.operators.ordering import top_k

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WIDTH = 3
WHITE_SPACE = " \t\n\v\f\r"
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_full_stops": b".",
    # Whitespace and UTF-8 continuation bytes.
    "n_other_bytes": WHITE_SPACE.encode() + bytes(range(0x80, 0xC0)),
}
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher ratio can only lower the score.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_full_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train on at most `max_rows` labelled documents, sampled by id hash. Labels are 1 for good and 0 for bad.

    Null ids and null labels are ignored, and an id with multiple labels gets the lowest. If there are no
    labelled documents, the model rejects nothing.
    """
    texts = docs.select(
        as_column(id_col).alias("id"), as_column(text_col).alias("text")
    )
    doc_labels = labels.groupBy(as_column(id_col).alias("id")).agg(
        F.min(as_column(label_col).cast("int")).alias("label")
    )
    matched_labels = doc_labels.dropna().join(texts, "id", "left_semi")
    sample = F.broadcast(top_k(matched_labels, [F.xxhash64("id")], max_rows))

    def extract_features(values: pa.Array) -> pa.Array:
        return pa.array(
            feature_matrix(text_statistics(values)).tolist(), pa.list_(pa.float64())
        )

    features = apply_kernel(
        lambda: extract_features, to_arrow_text("text"), "array<double>"
    )
    examples = (
        texts.join(sample, "id")
        .groupBy("id", "label")
        .agg(F.min(features).alias("features"))
        .collect()
    )
    examples.sort()
    matrix = np.array([row.features for row in examples]).reshape(-1, len(FEATURES))
    is_good = np.array([row.label > 0 for row in examples], float)
    return fit_forest(matrix, is_good, [constraint for *_, constraint in FEATURES])


def score_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add the `REPORTED_STATISTICS` columns, `base_failed`, `kept` and the model's `quality_score` (0 to 1).

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words are in
    repeated word trigrams. It is kept if it passes the base rules and scores at least `min_score`.

    Null or empty texts have no words and fail. Long texts are scored in full. Rows are scored independently,
    without a shuffle, and empty input produces empty output. All columns are preserved, except that any with
    the same name as an added column are overwritten.
    """
    scored = wrap_row(docs, verdict=_evaluate_quality(model, min_score, text_col))
    return unwrap_row(
        scored,
        **{
            name: F.col("verdict")[name]
            for name in scored.schema["verdict"].dataType.names
        },
    )


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, unchanged."""
    return docs.filter(_evaluate_quality(model, min_score, text_col)["kept"])


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts as arrays with one element per text."""
    data, offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[data]
    counts = {
        name: np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }
    counts["word_chars"] = np.diff(offsets) - counts.pop("n_other_bytes")
    return counts | _word_statistics(Words.of(texts)) | _line_statistics(texts)


def feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[num] / np.maximum(statistics[denom], 1)
            for num, denom, _ in FEATURES
        ]
    )


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    # The same word gets a different code in each text, so n-grams can only match within a text.
    codes = factorize_rows([words.owners, words.codes])
    starts = np.flatnonzero(
        words.owners[REPEAT_WIDTH - 1 :] == words.owners[: 1 - REPEAT_WIDTH]
    )
    ngrams = factorize_rows(codes[starts + k] for k in range(REPEAT_WIDTH))
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[np.bincount(ngrams)[ngrams] > 1, None] + np.arange(REPEAT_WIDTH)
    ] = True
    text_index_by_code = np.zeros(codes.max(initial=-1) + 1, np.int64)
    text_index_by_code[codes] = words.owners
    text_indices = {
        "n_repeat_words": words.owners[is_repeated],
        "n_doubled_words": words.owners[1:][codes[1:] == codes[:-1]],
        "n_distinct_words": text_index_by_code,
    }
    n_texts = len(words.counts)
    return {"n_words": words.counts} | {
        name: np.bincount(indices, minlength=n_texts)
        for name, indices in text_indices.items()
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines.values, WHITE_SPACE)).to_numpy() > 0
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    distinct = np.unique(
        (text_indices << 32)
        | lines.values.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct >> 32, minlength=len(texts)),
    }


def _evaluate_quality(model: Forest, min_score: float, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        n_words = statistics["n_words"]
        scores = model.probabilities(feature_matrix(statistics))
        failed = (n_words < MIN_WORDS) | (
            100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        reported = {name: statistics[name] for name in REPORTED_STATISTICS}
        return to_struct_array(
            **reported,
            base_failed=failed,
            kept=~failed & (scores >= min_score),
            quality_score=scores,
        )

    count_fields = ", ".join(f"{name}: long" for name in REPORTED_STATISTICS)
    result_type = f"struct<{count_fields}, base_failed: boolean, kept: boolean, quality_score: double>"
    return apply_kernel(lambda: score_batch, to_arrow_text(text_col), result_type)
