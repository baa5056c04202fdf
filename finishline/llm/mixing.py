"""Mix sources to target weights with hash-threshold histograms, using only built-in functions.

Each document has a deterministic sampling hash, ``draw``. A source is repeated for a number of
full epochs, plus a partial epoch of documents whose hash is below a threshold. The threshold comes
from a size histogram over the hash's leading bits, refining only the bucket containing the cutoff.
Documents are never sorted or shuffled, and a smaller budget's mix is a subset of a larger one's.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from finishline.errors import FinishlineError
from finishline.llm.frames import (
    adaptive_join,
    with_row_index,
    materialize,
    exclusive_running_sum,
    row_struct,
)
from finishline.operators.joins import join_null_safe
from finishline.runtime import require_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str = "text") -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets each document's copy count via a threshold per source and budget."""

    sizes: DataFrame
    thresholds: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``copies`` and the sampled size (``taken``) per planned document and budget."""
        df = adaptive_join(self.sizes, self.thresholds, ["source"], spread_by="draw")
        copies = _copy_count().alias("copies")
        sampled_size = (copies * col("size")).alias("taken")
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            copies,
            "source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Resample ``docs``, repeating each row by its copy count for a planned ``budget``."""
        thresholds = self.thresholds.filter(col("budget") == budget)
        if thresholds.isEmpty() and not self.thresholds.isEmpty():
            raise FinishlineError(f"the mix was not planned for a budget of {budget}")
        df = docs.select(row_struct(), _source_column(), _draw(self.seed))
        df = adaptive_join(df, thresholds, ["source"], spread_by="draw")
        repeats = explode(array_repeat(lit(0), _copy_count().cast("int")))
        return df.select("row", repeats).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
    bucket_bits: int = 12,
) -> MixPlan:
    """Allocate each budget, a multiple of the corpus size, across the sources by weight.

    ``weights`` maps sources to weights (0 if missing), or is a sequence assigned round-robin to
    the sources in code point order. Each source is capped at ``max_epochs`` times its size, and
    the excess is redistributed by weight. ``size`` defaults to the word count.
    Documents are never split, so a source misses its target by at most half a document.

    A null source is a separate source and sorts last. Null or empty texts have size 0, and sources
    of size 0 are not sampled. The sampling hash uses only ``doc_id`` and ``text``: rows that share
    both are all counted and get the same copy count, and ids may be null. Empty input returns an
    empty mix. Other columns are not read, and :meth:`MixPlan.apply` preserves them.
    """
    require_columns(docs, ["doc_id", "text", "source"], "Mixing")
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise FinishlineError("mixing needs weights and budgets, none of them negative")
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    sizes = materialize(
        docs.select("doc_id", _source_column(), size.alias("size"), _draw(seed)),
        "sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_source_weights(sources, weights), "sources")
    targets = reduce(
        DataFrame.union,
        (
            _allocate_targets(sources, budget, max_epochs)
            for budget in sorted(set(budgets))
        ),
    )
    return MixPlan(
        sizes,
        materialize(_compute_thresholds(sizes, targets, bucket_bits), "thresholds"),
        seed,
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _draw(seed: int) -> Column:
    digest = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(digest, 64 - DRAW_BITS).alias("draw")


def _copy_count() -> Column:
    return col("epochs") + (col("draw") < col("threshold")).cast("long")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        sources = with_row_index(sources, asc_nulls_last("source"), "place")
        weight_array = lit([float(value) for value in weights])
        weight = weight_array[(col("place") % len(weights)).cast("int")]
    return sources.select("source", "source_size", weight.alias("weight"))


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate target sizes by water-filling, redistributing the excess to uncapped sources."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale, n_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        count, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if count == n_capped or not uncapped_weight:
            break
        scale = max(scale, (budget * total_size - capped_size) / uncapped_weight)
        n_capped = count
    target = least(cap, weight * scale).alias("target")
    return sources.select(
        "source", lit(float(budget)).alias("budget"), "source_size", target
    )


def _compute_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Add the number of full ``epochs`` and the partial epoch's ``threshold`` to each target.

    A boundary is a range of sampling hashes and the remaining size (``rest``) to sample from
    that range. Each pass narrows it to one bucket, until it contains a single hash value.
    """
    keys = ["source", "budget"]
    target_size = F.round("target").cast("long")
    remaining = col("rest")
    epoch_size = greatest("source_size", lit(1))
    boundaries = targets.select(
        *keys,
        (target_size % epoch_size).alias("rest"),
        epoch_size.alias("size"),
        lit(0).alias("low"),
        lit(2**DRAW_BITS - 1).alias("high"),
    ).filter(remaining > 0)
    shift = DRAW_BITS
    while not boundaries.filter(col("low") < col("high")).isEmpty():
        shift = max(shift - bucket_bits, 0)
        candidates = adaptive_join(
            sizes, boundaries.drop("size"), ["source"], spread_by="draw"
        )
        candidates = candidates.filter(col("draw").between(col("low"), col("high")))
        histogram = candidates.groupBy(
            *keys, "rest", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        offset = remaining - exclusive_running_sum(col("size"), "bucket", within=keys)
        boundary = histogram.withColumn("rest", offset).filter(
            (remaining >= 0) & (remaining < col("size"))
        )
        boundaries = materialize(boundary, "boundaries")

    round_up = 2 * remaining >= col("size")
    thresholds = boundaries.select(
        *keys, (col("low") + round_up.cast("long")).alias("found")
    )
    return join_null_safe(targets, thresholds, keys, "left").select(
        *targets.columns,
        call_function("div", target_size, epoch_size).alias("epochs"),
        coalesce("found", lit(0)).alias("threshold"),
    )
