"""Tokenize texts with a per-task cache that avoids re-encoding repeated words.

Throughout the package, a token id sequence is a single binary value of little-endian uint32s. Spark can slice
and hash it without processing individual ids, and `numpy.frombuffer(ids, "<u4")` decodes it.
"""

import json
import os
from collections.abc import Callable, Mapping
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelscope.llm.batches import (
    Kernel,
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
)

ID_TYPE = np.dtype("<u4")
# Encoding uses little memory per byte, and larger batches need fewer distinct-word lookups overall.
ENCODE_BYTES = 2**21
MEMO_BYTES = 2**25
BYTES_PER_ENTRY = 112
WORDS_PER_PASSAGE = 256


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(spark: SparkSession, path: str) -> Callable[[], Kernel]:
    """Broadcast a `tokenizers` JSON file and return a factory that tasks call to build a text-to-ids kernel.

    Special tokens are not added, and special token strings in the input are encoded as ordinary text.
    """
    text = Path(path).read_text(encoding="utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (text, _byte_level_sizes(json.loads(text)))
    )

    def make_kernel() -> Kernel:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        config_json, token_sizes = tokenizer_broadcast.value
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: pa.Array) -> pa.Array:
            ids = [
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ]
            return to_binary_array(
                np.fromiter(chain.from_iterable(ids), ID_TYPE),
                sizes_to_offsets([len(seq) for seq in ids]),
            )

        if token_sizes is None:
            return encode
        # Disable the library's word cache: it would never be hit and would hold worker memory after the task ends.
        tokenizer.model._resize_cache(0)
        return make_wordwise_encoder(encode, token_sizes)

    return make_kernel


def token_sizes_by_id(vocabulary: Mapping[str | bytes, int]) -> np.ndarray:
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


def make_wordwise_encoder(encode: Kernel, token_sizes: np.ndarray) -> Kernel:
    """Add word-level caching to an encoder that uses standard byte-level pre-tokenization.

    Texts are split only where the pre-tokenizer is guaranteed to split too. Uncached pieces are concatenated
    into passages and encoded, and the ids are mapped back to pieces using `token_sizes`, the byte length of
    each token.
    """

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        first_bytes = data[offsets[:-1]]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        # A space followed by non-whitespace always starts a new word, regardless of the preceding text.
        can_append = (
            (first_bytes == ord(" "))
            & (np.diff(offsets) > 1)
            & _is_non_whitespace(second_bytes)
        )
        can_append[::WORDS_PER_PASSAGE] = False
        passages = to_binary_array(data, offsets[np.append(~can_append, True)]).cast(
            pa.large_string()
        )
        ids = flatten_bytes(encode(passages))[0].view(ID_TYPE)
        token_offsets = sizes_to_offsets(token_sizes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("The vocabulary lacks a token for some byte of the text")
        return to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    encode_cached = memoize_kernel(encode_pieces)

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        splits = _find_safe_splits(data, offsets)
        return concat_groups(
            encode_cached(to_binary_array(data, splits)),
            np.searchsorted(splits, offsets),
        )

    return encode_texts


def memoize_kernel(kernel: Kernel) -> Kernel:
    """Cache a kernel's results on binary values up to `MEMO_BYTES`. Common values appear early and are not evicted."""
    index_by_key, cache, free_bytes = {}, pa.array([], pa.large_binary()), MEMO_BYTES

    def get_or_compute(values: pa.Array) -> pa.Array:
        nonlocal cache, free_bytes
        dict_encoded = values.dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(index_by_key.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses, results = np.flatnonzero(indices < 0), cache
        if len(misses):
            uncached = dict_encoded.dictionary.take(misses)
            results, indices[misses] = pa.concat_arrays([cache, kernel(uncached)]), len(
                cache
            ) + np.arange(len(misses))
            if free_bytes > 0:
                index_by_key.update(
                    zip(keys[misses], indices[misses].tolist(), strict=True)
                )
                free_bytes -= (
                    uncached.nbytes
                    + results.nbytes
                    - cache.nbytes
                    + BYTES_PER_ENTRY * len(misses)
                )
                cache = results
        return results.take(indices[dict_encoded.indices.to_numpy()])

    return get_or_compute


def concat_groups(pieces: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values into the groups delimited by `group_offsets`."""
    data, offsets = flatten_bytes(pieces)
    return to_binary_array(data, offsets[group_offsets])


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenization.

    Besides text boundaries, splits fall before the last space or newline preceding a word, after that
    newline, and between an ASCII letter and a following ASCII non-letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    precedes_word = _is_non_whitespace(data[1:]) & ~is_split[1:-1]
    ends_line = precedes_word & (data[:-1] == ord("\n"))
    is_letter = (data | 0x20) - ord("a") < 26
    is_split[:-2] |= ends_line | (precedes_word & (data[:-1] == ord(" ")))
    is_split[1:-1] |= ends_line | (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80))
    return np.flatnonzero(is_split)


def _is_non_whitespace(first_bytes: np.ndarray) -> np.ndarray:
    """Flag UTF-8 lead bytes that cannot start whitespace. Non-ASCII whitespace starts with 0xC2 or 0xE1 to 0xE3."""
    return (
        (first_bytes > 0x20)
        & (first_bytes != 0xC2)
        & ((first_bytes < 0xE1) | (first_bytes > 0xE3))
    )


def _byte_level_sizes(config: dict) -> np.ndarray | None:
    """Return token sizes for plain byte-level BPE, where `make_wordwise_encoder` gives identical ids, else None."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
    return token_sizes_by_id(model["vocab"]) if is_plain_bpe else None
