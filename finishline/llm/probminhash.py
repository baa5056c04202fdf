"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from finishline.llm.batches import (
    find_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# The SplitMix64 increment, also used as an odd hash multiplier.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_BURST_SIZE = 64

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShingleBags:
    """Sorted, distinct shingle hashes and their weights for each text in a batch."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleBags":
        """Lowercase the texts, split on whitespace, and build shingles of ``width`` words.

        A text with fewer words, or none, has one shingle. A shingle that occurs ``n`` times has
        weight ``1 + ln n``, so a heavily repeated line cannot dominate the text.
        """
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

        # Zero-pad each text so that short texts still produce a full shingle.
        starts = lengths_to_offsets(n_words + width)
        padded_words = np.zeros(starts[-1] + width, np.uint64)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        padded_words[concat_ranges(starts[:-1], n_words)] = word_hashes[codes[is_word]]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * _GOLDEN_GAMMA
                + padded_words[shift : shift + starts[-1]]
            )

        n_shingles = np.maximum(n_words - width + 1, 1)
        hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        is_run_start = run_start_mask(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(hashes))
        return cls(
            hashes[run_starts], 1 + np.log(counts), np.searchsorted(run_starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bag(self, text_idx: int) -> Bag:
        span = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.hashes[span], self.weights[span]

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and its weight normalized by that text's total."""
        text_indices = np.repeat(np.arange(len(self)), np.diff(self.offsets))
        return (
            text_indices,
            self.weights / segment_sums(self.weights, self.offsets)[text_indices],
        )

    def name(self, text_idx: int) -> bytes:
        """Return a 16-byte fingerprint that is equal for equal bags and sorts smaller bags first."""
        hashes, weights = self.bag(text_idx)
        counts = np.rint(np.exp(weights - 1)).astype("<u4")
        digest = xxhash.xxh3_128_digest(hashes.tobytes() + counts.tobytes())
        return len(hashes).to_bytes(4) + digest[:12]

    def spanning_links(
        self, labels: np.ndarray, threshold: float
    ) -> list[tuple[int, int]]:
        """Return a spanning forest over the clusters in ``labels``, of pairs meeting ``threshold``.

        An inverted index gives the fractions ``a`` and ``b`` of two texts' weights that come from
        shared shingles. Their similarity is at most ``1 / (1 / a + 1 / b - 1)``, which prunes most
        pairs before verification. Texts in the largest cluster are indexed but never used to probe.
        """
        text_indices, norm_weights = self.shares()
        postings = np.argsort(self.hashes)
        sorted_hashes = self.hashes[postings]
        labels = labels.copy()
        edges = []
        for text_idx in np.flatnonzero(labels != np.bincount(labels).argmax()):
            span = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
            starts = np.searchsorted(sorted_hashes, self.hashes[span])
            counts = (
                np.searchsorted(sorted_hashes, self.hashes[span], side="right") - starts
            )
            matches = postings[concat_ranges(starts, counts)]
            a = np.bincount(
                text_indices[matches], np.repeat(norm_weights[span], counts), len(self)
            )
            b = np.bincount(text_indices[matches], norm_weights[matches], len(self))
            is_candidate = (
                (a > 0)
                & (a * b >= threshold * (a + b - a * b))
                & (labels != labels[text_idx])
            )
            for other_idx in np.flatnonzero(is_candidate):
                is_unmerged = labels[other_idx] != labels[text_idx]
                if (
                    is_unmerged
                    and probability_jaccard(self.bag(text_idx), self.bag(other_idx))
                    >= threshold
                ):
                    labels[labels == labels[other_idx]] = labels[text_idx]
                    edges.append((text_idx, other_idx))
        return edges

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``size`` registers for each text.

        Two texts match in each register with probability equal to their similarity.

        Each shingle is a Poisson process, seeded by its hash, with its weight as the rate. Each
        arrival goes to a random register, which keeps the earliest shingle. A shingle stops once
        its arrival time exceeds that of every register of its text, so most shingles of a long
        text draw a single arrival instead of ``size``.
        """
        min_times = np.full(len(self) * size, np.inf)
        registers = np.zeros(len(self) * size, np.uint64)
        hashes, rates = self.hashes, self.weights
        text_indices = np.repeat(np.arange(len(self)), np.diff(self.offsets))
        last_times, n_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            burst_size = min(max(n_draws // 2, 1), _MAX_BURST_SIZE)
            steps = np.arange(n_draws + 1, n_draws + burst_size + 1, dtype=np.uint64)[
                :, None
            ]
            draws = mix64(hashes + steps * _GOLDEN_GAMMA)
            uniform = ((draws >> 24).astype(np.float64) + 0.5) / 2**40
            times = last_times + np.cumsum(-np.log(uniform), axis=0) / rates
            slots = text_indices * size + ((draws & 0xFFFFFF) * size >> 24).astype(
                np.int64
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            is_earliest = times == min_times[slots]
            registers[slots[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
                is_earliest
            ]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_indices = text_indices[active]
            last_times = times[-1, active]
            n_draws = n_draws + burst_size
        return registers.reshape(-1, size)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the exact probability Jaccard similarity (Moulton and Jiang, 2018) of two texts.

    For weights ``x`` and ``y``, this sums ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the
    shared shingles ``i``. If no shingle repeats, it equals the standard Jaccard similarity.
    Sorting by ``x / y`` reduces each inner sum to a prefix sum of ``y`` and a suffix sum of ``x``.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    is_shared, right_indices = find_sorted(right_hashes, left_hashes)
    x = left_weights[is_shared]
    y = right_weights[right_indices]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    inner_sums = (left_weights.sum() - x.cumsum()) / x + (
        right_weights.sum() - y.sum() + y.cumsum()
    ) / y
    return float((1 / inner_sums).sum())


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band's index and registers into one signed 64-bit LSH bucket per text and band."""
    buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets * _GOLDEN_GAMMA + registers)
    return buckets.view(np.int64)
