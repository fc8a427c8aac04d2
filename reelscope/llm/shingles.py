"""Task-local word shingling, similarity sketches and exact Jaccard comparison."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelscope.llm.batches import Words, sizes_to_offsets, mix64, factorize_rows

EMPTY_BIN = np.iinfo(np.uint64).max
ROUND_SHIFT = 48
DRAWS_PER_STEP = 2**16


class ShingleSets(NamedTuple):
    """The sorted, deduplicated shingles of each text in a batch, concatenated into one flat array.

    ASCII letters are lowercased. A text shorter than the shingle width yields one shingle of all its words.
    """

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of 64-bit shingle hashes, which are consistent across tasks."""
        words = Words.of(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
        )
        starts, columns = words.windows(width)
        hashes = np.zeros(len(starts), np.uint64)
        for column in columns:
            hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[column]
        return cls._distinct(hashes, words.owners[starts], len(texts))

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of collision-free, 0-based shingle ids that are local to this batch of texts."""
        words = Words.of(pc.ascii_lower(texts))
        starts, columns = words.windows(width)
        return cls._distinct(factorize_rows(columns), words.owners[starts], len(texts))

    @classmethod
    def _distinct(
        cls, shingles: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> "ShingleSets":
        for text_shingles in np.split(
            shingles, np.flatnonzero(np.diff(text_indices)) + 1
        ):
            text_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            shingles[is_first], np.bincount(text_indices[is_first], minlength=n_texts)
        )

    def each(self) -> list[np.ndarray]:
        return np.split(self.members, np.cumsum(self.sizes)[:-1])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [xxhash.xxh3_128_digest(shingles) for shingles in self.each()]


def similarity_sketches(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Return one sketch row per set. Two rows match in a bin with probability equal to the sets' Jaccard similarity.

    Implements "Fast similarity sketching" by Dahlgaard, Knudsen and Thorup (FOCS 2017). Each round hashes
    every member to a value and a bin, and each bin keeps the minimum value from its earliest round. The first
    `n_bins` rounds choose bins at random. Each later round targets a different fixed bin, which guarantees
    that all bins are filled. A set is done once its sketch is full, which takes one round for a long text.
    """
    sketches = np.full((len(sets.sizes), n_bins), EMPTY_BIN)
    members = sets.members
    unfilled = np.flatnonzero(sets.sizes)
    next_round = 0
    while len(unfilled):
        # Extra rounds do not change a full sketch, so rounds can be batched when few members remain.
        last_round = min(next_round + DRAWS_PER_STEP // len(members), 2 * n_bins - 1)
        rounds = np.arange(next_round, last_round + 1, dtype=np.uint64)[:, None]
        hashes = mix64(members ^ mix64(rounds + 1))
        bins = ((hashes >> 32) * n_bins) >> 32
        has_fixed_bin = rounds[:, 0] >= n_bins
        bins[has_fixed_bin] = rounds[has_fixed_bin] - n_bins
        flat_indices = bins.view(np.int64) + np.repeat(
            unfilled * n_bins, sets.sizes[unfilled]
        )
        values = (rounds << ROUND_SHIFT) | ((hashes << 32) >> (64 - ROUND_SHIFT))
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())

        has_empty_bin = sketches[unfilled].max(axis=1) == EMPTY_BIN
        members = members[np.repeat(has_empty_bin, sets.sizes[unfilled])]
        unfilled = unfilled[has_empty_bin]
        next_round += len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of adjacent bins, salted so that keys differ between bands."""
    salted = mix64(
        sketches ^ mix64(np.arange(1, sketches.shape[1] + 1, dtype=np.uint64))
    )
    return salted.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)


def merge_similar(
    sets: ShingleSets, labels: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the clusters of sets that meet the Jaccard threshold, giving each cluster its minimum label.

    `sets` must come from `ShingleSets.numbered`. Only pairs with different `sides` and different labels are
    compared, so a clique takes one pass. Pairs are also pruned if they have too few shared shingles (those
    occurring in more than one set) to meet the threshold.
    """

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    frequencies = np.bincount(sets.members)
    is_shared = frequencies[sets.members] > 1
    shared = ShingleSets(
        sets.members[is_shared],
        np.diff(sizes_to_offsets(is_shared)[sizes_to_offsets(sets.sizes)]),
    )
    shared_by_set = shared.each()
    labels = labels.copy()
    in_probe = np.zeros(len(frequencies), bool)
    candidates = np.flatnonzero(
        meets_threshold(shared.sizes, sets.sizes + shared.sizes) & (shared.sizes > 0)
    )
    for position, probe in enumerate(candidates, 1):
        others = candidates[position:]
        max_overlap = np.minimum(shared.sizes[others], shared.sizes[probe])
        can_match = meets_threshold(max_overlap, sets.sizes[others] + sets.sizes[probe])
        others = others[
            can_match
            & (labels[others] != labels[probe])
            & (sides[others] != sides[probe])
        ]
        if not len(others):
            continue
        in_probe[shared_by_set[probe]] = True
        hits = in_probe[np.concatenate([shared_by_set[other] for other in others])]
        in_probe[shared_by_set[probe]] = False
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(shared.sizes[others])[:-1], dtype=np.int64
        )
        to_merge = labels[
            np.append(
                others[
                    meets_threshold(overlap, sets.sizes[others] + sets.sizes[probe])
                ],
                probe,
            )
        ]
        labels[np.isin(labels, to_merge)] = to_merge.min()
    return labels
