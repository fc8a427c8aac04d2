"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.batches import (
    apply_kernel,
    to_arrow_text,
    sizes_to_offsets,
    slice_by_bytes,
    to_struct_array,
)
from reelscope.llm.rows import unwrap_row, wrap_row
from reelscope.storage.scratch import materialize_to_scratch

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
# Characters per chunk. Must be at most 2**16 so that a text index and a bucket can be packed into 32 bits.
CHUNK_LENGTH = 2**16
# The log-likelihood matrix takes 256 KiB per language, so this caps each broadcast at 64 MiB.
LANGUAGES_PER_PASS = 256
PRODUCTS_PER_STEP = 2**21
MAX_BUFFERED_LANGUAGES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, their priors, and a materialized table of counts `n` by `lang` and `bucket`."""

    languages: list[str]
    log_priors: np.ndarray
    counts: DataFrame
    used_buckets: np.ndarray
    smoothing: float
    languages_per_pass: int = LANGUAGES_PER_PASS

    def passes(self) -> list[slice]:
        """Return one slice of `languages` per scoring pass."""
        step = self.languages_per_pass
        return [
            slice(start, start + step) for start in range(0, len(self.languages), step)
        ]

    def log_likelihoods(self, group: slice) -> np.ndarray:
        """Return the log probability of each bucket (rows) given each language in `group` (columns)."""
        langs = self.languages[group]
        sparse_counts = self.counts.filter(
            F.col("lang").between(langs[0], langs[-1]) & (F.col("bucket") < BUCKETS)
        ).toArrow()
        counts = np.zeros((BUCKETS, len(langs)))
        lang_indices = pc.index_in(sparse_counts["lang"], pa.array(langs, pa.string()))
        counts[sparse_counts["bucket"].to_numpy(), lang_indices.to_numpy()] = (
            sparse_counts["n"].to_numpy()
        )
        smoothed = counts[self.used_buckets] + self.smoothing
        # Buckets unseen in training stay at zero so that they do not affect any language's score.
        matrix = np.zeros(counts.shape, np.float32)
        matrix[self.used_buckets] = np.log(smoothed / smoothed.sum(axis=0))
        return matrix


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the n-grams of the full labeled texts, pre-aggregating counts per task before the shuffle.

    Each distinct label becomes a language, with no limit on their number. Rows with a null label or no letters
    are ignored, and duplicate rows each count. If no usable rows remain, the model has no languages.
    """
    labeled_df = docs.filter(as_column(lang_col).isNotNull())
    labeled_df = labeled_df.select(
        to_arrow_text(lang_col).alias("lang"), to_arrow_text(text_col).alias("text")
    )
    partial_counts = labeled_df.mapInArrow(
        _count_by_language, "lang string, bucket int, n long"
    )
    counts = materialize_to_scratch(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )

    is_ngram = F.col("bucket") < BUCKETS
    used_buckets = np.sort(
        counts.filter(is_ngram)
        .select("bucket")
        .distinct()
        .toArrow()["bucket"]
        .to_numpy()
    )
    text_counts = counts.filter(~is_ngram).toArrow().sort_by("lang")
    n_texts = text_counts["n"].to_numpy()
    return LanguageModel(
        text_counts["lang"].to_pylist(),
        np.log(n_texts / n_texts.sum()),
        counts,
        used_buckets,
        smoothing,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full text, and `score`, its posterior probability.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. Rows are scored independently without a shuffle, and empty input
    gives empty output. Input columns are preserved unless an output column of the same name replaces them.

    If the languages do not fit in one broadcast, scoring takes multiple passes and gives the same result.
    """
    predictions_df = _predict_language(docs, model, text_col)
    return unwrap_row(
        predictions_df,
        lang_pred=F.coalesce("lang", F.lit(UNDETERMINED)),
        score=F.col("score"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Return rows, unchanged, with a predicted language in `wanted` (default: any) scoring at least `min_score`."""
    is_wanted = (
        F.col("lang").isNotNull()
        if wanted is None
        else F.col("lang").isin(list(wanted))
    )
    return unwrap_row(
        _predict_language(docs, model, text_col).filter(
            is_wanted & (F.col("score") >= min_score)
        )
    )


def ngram_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse blocks of (text index, bucket, count) arrays in text order. Sum the blocks for total counts.

    Texts are lowercased and padded with a space at each end so that the first and last words get the same
    boundary n-grams as other words.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        "".join([*padded, " " * LONGEST_NGRAM]).encode("utf-32-le"), "<u4"
    )
    for start in range(0, offsets[-1], CHUNK_LENGTH):
        stop = min(start + CHUNK_LENGTH, offsets[-1])
        first_text, last_text = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        lengths = np.diff(offsets[first_text : last_text + 2].clip(start, stop))
        text_index_bits = np.repeat(
            np.arange(len(lengths), dtype=np.uint32) << BUCKET_BITS, lengths
        )
        remaining = np.repeat(
            offsets[first_text + 1 : last_text + 2], lengths
        ) - np.arange(start, stop)
        hashes, packed_keys = np.uint32(1), []
        for k in range(LONGEST_NGRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[start + k : stop + k]
            ) * np.uint32(0x9E3779B1)
            packed_keys.append(
                (text_index_bits | (hashes >> (32 - BUCKET_BITS)))[remaining > k]
            )
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        yield first_text + (packed_keys >> BUCKET_BITS), packed_keys % BUCKETS, counts


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial counts by language and bucket. The extra bucket `BUCKETS` holds the text count."""
    totals = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))

    def flush_counts(lang: str) -> pa.RecordBatch:
        counts = totals.pop(lang)
        buckets = np.flatnonzero(counts).astype(np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )

    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        rows = rows.filter(_has_letter(rows["text"]))
        for lang in pc.unique(rows["lang"]).to_pylist():
            texts = rows["text"].filter(pc.equal(rows["lang"], lang))
            totals[lang][BUCKETS] += len(texts)
            for _, buckets, counts in ngram_counts(texts):
                np.add.at(totals[lang], buckets, counts)
            if len(totals) > MAX_BUFFERED_LANGUAGES:
                yield flush_counts(lang)
    yield from map(flush_counts, list(totals))


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Return wrapped rows with the predicted `lang` (null if undetermined) and its `score`."""
    if not model.languages:
        return wrap_row(docs, lang=F.lit(None).cast("string"), score=F.lit(0.0))
    first_group, *remaining_groups = model.passes()
    predictions_df = wrap_row(
        docs, best=_predict_in_group(model, first_group, as_column(text_col))
    )
    for group in remaining_groups:
        # Materialize to force a stage boundary, so that no task needs two broadcast matrices.
        predictions_df = materialize_to_scratch(predictions_df).withColumn(
            "rival", _predict_in_group(model, group, F.col("row")[text_col])
        )
        predictions_df = predictions_df.select(
            "row", _merge_predictions(F.col("best"), F.col("rival")).alias("best")
        )
    score = F.when(F.col("best.lang").isNotNull(), 1 / F.col("best.mass")).otherwise(
        0.0
    )
    return predictions_df.select("row", "best.lang", score.alias("score"))


def _predict_in_group(model: LanguageModel, group: slice, text: Column) -> Column:
    """Predict the most likely language in `group`.

    Returns a struct of the top `lang`, its `log_joint` probability, and `mass`, the group's total joint
    probability divided by that of the top language.
    """
    langs = model.languages[group]
    log_priors = model.log_priors[group]
    broadcast_matrix = model.counts.sparkSession.sparkContext.broadcast(
        model.log_likelihoods(group)
    )
    step = max(PRODUCTS_PER_STEP // len(langs), 1)

    def classify(texts: pa.Array) -> pa.Array:
        scores = np.tile(log_priors, (len(texts), 1))
        for block in ngram_counts(texts):
            for start in range(0, len(block[0]), step):
                text_indices, buckets, counts = (
                    column[start : start + step] for column in block
                )
                text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
                scores[text_indices[text_starts]] += np.add.reduceat(
                    broadcast_matrix.value.take(buckets, axis=0) * counts[:, None],
                    text_starts,
                )
        best_indices = pa.array(scores.argmax(axis=1), mask=~_has_letter(texts))
        max_scores = scores.max(axis=1)
        return to_struct_array(
            lang=pa.array(langs).take(best_indices),
            log_joint=max_scores,
            mass=np.exp(scores - max_scores[:, None]).sum(axis=1),
        )

    return apply_kernel(
        lambda: classify,
        to_arrow_text(text),
        "struct<lang: string, log_joint: double, mass: double>",
    )


def _merge_predictions(left: Column, right: Column) -> Column:
    """Merge two `_predict_in_group` results into one prediction over both groups. Ties go to `left`."""
    best = F.when(left["log_joint"] >= right["log_joint"], left).otherwise(right)
    rescaled_masses = [
        pred["mass"] * F.exp(pred["log_joint"] - best["log_joint"])
        for pred in (left, right)
    ]
    return best.withField("mass", rescaled_masses[0] + rescaled_masses[1])
