"""Interpolated Kneser-Ney character language models, stored in sorted hash arrays.

Text is normalised to lower-case letters and combining marks; runs of other characters collapse
to one space. Each character is encoded as a 12-bit *symbol*, and an n-gram is packed into one
integer with its last symbol in the highest bits. Spark computes counts, context totals and
discounts over all texts. Every distinct n-gram is retained unless the caller sets a limit.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from finishline.llm.batches import find_sorted, mix64, lengths_to_offsets, slice_batches
from finishline.llm.frames import (
    adaptive_join,
    materialize,
    text_column,
    exclusive_running_sum,
)

ORDER = 5
SYMBOL_BITS = 12
SPACE = ord(" ")
# Pads the context at the start of a text.
_START_SYMBOL = 0x02
# Code points below ``_DIRECT`` map to themselves. Others hash into the rest, modulo a prime.
_DIRECT, _SHARED = 2048, 2039
_UNIFORM_PROBABILITY = 2.0**-SYMBOL_BITS
# N-grams are ranked by frequency tier, with a hash bucket as the tie-breaker within a tier.
_TIERS_PER_DOUBLING, _LOTS = 4, 64


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Alphabet:
    """Maps characters to symbols and texts to n-grams. Built once per task."""

    def __init__(self):
        points = np.arange(0x110000, dtype="<u4")
        self.is_letter = np.strings.isalpha(points.view("<U1"))
        combining_marks = [
            point
            for point in range(0x300, 0x3100)
            if unicodedata.category(chr(point))[0] == "M"
        ]
        self.is_letter[combining_marks] = True
        symbols = np.where(points < _DIRECT, points, _DIRECT + points % _SHARED)
        self.symbols = np.where(self.is_letter, symbols, SPACE).astype(np.uint16)

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, and the offsets of each text's n-grams.

        Each text is padded with a space on both sides, and only the trailing one is predicted.
        A text without letters has no n-grams.
        """
        lowered = pc.utf8_lower(texts).to_pylist()
        symbols = self.symbols[
            code_points("".join(f"{' ' * ORDER}{text} " for text in lowered))
        ]
        starts = lengths_to_offsets([len(text) + ORDER + 1 for text in lowered])[:-1]
        symbols[starts[:, None] + np.arange(ORDER - 1)] = _START_SYMBOL
        is_space = symbols == SPACE
        symbols = symbols[~(is_space & np.roll(is_space, 1))]

        count = max(len(symbols) - ORDER + 1, 0)
        ngrams = symbols[ORDER - 1 :].astype(np.uint64)
        for position in reversed(range(ORDER - 1)):
            ngrams <<= SYMBOL_BITS
            ngrams |= symbols[position : position + count]
        is_start = symbols == _START_SYMBOL
        last_is_start = is_start[ORDER - 1 :]
        prev_is_start = is_start[ORDER - 2 : -1]
        text_starts = np.flatnonzero(prev_is_start & ~last_is_start)
        ngrams = ngrams[~(last_is_start | prev_is_start)]
        return ngrams, np.append(
            text_starts - ORDER * np.arange(len(text_starts)), len(ngrams)
        )


@dataclass(frozen=True)
class HashArray:
    """Lookup table that uses binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: list[tuple[np.ndarray, np.ndarray]]) -> "HashArray":
        keys, values = map(np.concatenate, zip(*entries))
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return a match mask and the matching values."""
        found, indices = find_sorted(self.hashes, mix64(keys))
        return found, self.values[indices]


@dataclass(frozen=True)
class CharModel:
    """Interpolated negative log probabilities of observed n-grams, and context backoff costs."""

    ngram_costs: HashArray
    backoff_costs: HashArray

    @classmethod
    def of(cls, all_ngrams: np.ndarray, discounted_probs: np.ndarray) -> "CharModel":
        """Build an interpolated model from sorted n-grams of all orders, including all suffixes.

        A discounted probability is an n-gram's discounted count divided by its context total.
        Probability mass freed by discounting or pruning goes to the next lower order.
        """
        bounds = np.searchsorted(
            all_ngrams, 1 << SYMBOL_BITS * np.arange(1, ORDER, dtype=np.uint64)
        )
        orders = zip(np.split(all_ngrams, bounds), np.split(discounted_probs, bounds))
        lower_ngrams = np.zeros(1, np.uint64)
        lower_probs = np.full(1, _UNIFORM_PROBABILITY)
        costs, backoffs = [], []
        for length, (ngrams, discounted) in enumerate(orders, start=1):
            contexts, context_ids = np.unique(
                _context(ngrams, length), return_inverse=True
            )
            backoff_mass = np.maximum(
                1 - np.bincount(context_ids, discounted), np.finfo(float).eps
            )
            suffix_probs = lower_probs[
                np.searchsorted(lower_ngrams, ngrams >> SYMBOL_BITS)
            ]
            probs = discounted + backoff_mass[context_ids] * suffix_probs
            costs.append((ngrams, -np.log(probs)))
            backoffs.append((contexts, -np.log(backoff_mass)))
            lower_ngrams, lower_probs = ngrams, probs
        return cls(HashArray.of(costs), HashArray.of(backoffs))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``-ln P(last symbol | context)`` for each n-gram."""
        total = np.zeros(len(ngrams), np.float32)
        unmatched = np.arange(len(ngrams))
        for length in range(ORDER, 0, -1):
            found, values = self.ngram_costs.find(ngrams)
            total[unmatched[found]] += values
            unmatched = unmatched[~found]
            ngrams = ngrams[~found]
            found, values = self.backoff_costs.find(_context(ngrams, length))
            total[unmatched[found]] += values
            ngrams = ngrams >> SYMBOL_BITS
        total[unmatched] -= np.log(_UNIFORM_PROBABILITY)
        return total


def train_char_models(
    texts: DataFrame, max_ngrams: int | None = None
) -> dict[str, CharModel]:
    """Train one model per non-null ``label`` from the n-gram counts of the ``text`` column.

    Models are unpruned by default, so they grow with the corpus and must fit in memory.
    ``max_ngrams`` caps the total across all models and orders and is split equally among labels.
    A label over its quota has its rarest n-grams pruned. These back off to lower orders and still
    contribute to all statistics of the retained n-grams. Labels whose texts contain no letters
    get no model.
    """
    labelled_df = texts.select(col("label").cast("string"), text_column()).dropna(
        subset="label"
    )
    counts = labelled_df.mapInArrow(_count_ngrams, "label string, gram long, n long")
    counts = materialize(
        counts.groupBy("label", "gram").agg(F.sum("n").alias("n")), "counts"
    )
    ngrams = materialize(_add_lower_orders(counts), "ngrams")
    quota = None
    if max_ngrams is not None:
        quota = max_ngrams // max(counts.select("label").distinct().count(), 1)
    limits = materialize(_cutoffs_and_discounts(ngrams, quota), "limits")

    # Window partitions are bounded: a context has at most one n-gram per symbol.
    total = F.sum("n").over(Window.partitionBy("label", "context"))
    retained_df = adaptive_join(
        ngrams.withColumn("total", total), limits, ["label", "length"], spread_by="gram"
    )
    retained_df = retained_df.where(col("priority") >= col("cutoff"))
    discounted_prob = ((col("n") - col("discount")) / col("total")).alias("share")
    pdf = (
        retained_df.select("label", "gram", discounted_prob)
        .toArrow()
        .sort_by("gram")
        .to_pandas()
    )
    return {
        label: CharModel.of(group.gram.to_numpy(np.uint64), group.share.to_numpy())
        for label, group in pdf.groupby("label")
    }


def _add_lower_orders(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams, with ``n`` as the continuation count (distinct predecessors)."""
    df = counts.withColumn("frequency", col("n"))
    order_dfs = []
    for length in range(ORDER, 0, -1):
        context = col("gram") % 2 ** (SYMBOL_BITS * (length - 1))
        new_cols = {
            "length": lit(length),
            "context": context,
            "priority": _pruning_priority(length),
        }
        order_dfs.append(df.withColumns(new_cols).drop("frequency"))
        df = df.groupBy("label", shiftright("gram", SYMBOL_BITS).alias("gram")).agg(
            F.count("*").alias("n"), F.sum("frequency").alias("frequency")
        )
    return reduce(DataFrame.unionByName, order_dfs)


def _pruning_priority(length: int) -> Column:
    """Prioritise frequent n-grams, then shorter ones, so that a suffix outranks its n-gram.

    The priority has fewer than 100,000 distinct values regardless of corpus size.
    """
    tier = floor(log2("frequency") * _TIERS_PER_DOUBLING)
    return (tier * ORDER - length) * _LOTS + pmod(xxhash64("gram"), lit(_LOTS))


def _cutoffs_and_discounts(ngrams: DataFrame, quota: int | None) -> DataFrame:
    """Compute the pruning cutoff and discount for each label and order.

    The cutoff is the lowest priority within the label's quota. The discount is estimated from
    the number of n-grams seen once and twice (Ney, Essen and Kneser, 1994).
    """
    tiers = ngrams.groupBy("label", "length", "priority").agg(
        F.count("*").alias("size"),
        count_if(col("n") == 1).alias("once"),
        count_if(col("n") == 2).alias("twice"),
    )
    size = col("size")
    n1 = F.sum("once")
    n2 = F.sum("twice")
    rank = exclusive_running_sum(size, desc("priority"), within=["label"]) + size
    within_quota = lit(True) if quota is None else rank <= quota
    discount = least(greatest(try_divide(n1, n1 + 2 * n2), lit(0.1)), lit(0.95))
    return (
        tiers.withColumn("fitting", when(within_quota, col("priority")))
        .groupBy("label", "length")
        .agg(F.min("fitting").alias("cutoff"), discount.alias("discount"))
    )


def _context(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (2 ** (SYMBOL_BITS * (length - 1)) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = Alphabet()
    for batch in batches:
        for label in batch["label"].unique():
            for chunk in slice_batches([batch.filter(pc.equal(batch["label"], label))]):
                ngrams, counts = np.unique(
                    alphabet.ngrams(chunk["text"])[0], return_counts=True
                )
                columns = [pa.repeat(label, len(ngrams)), ngrams.view(np.int64), counts]
                yield pa.record_batch(columns, ["label", "gram", "n"])
