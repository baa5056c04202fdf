"""Toxicity scoring on deobfuscated text.

:mod:`finishline.llm.deobfuscation` normalizes each text using a character model of the corpus. A
sparse logistic regression then scores the result using word and stem features, called *cues*.
Cue weights are non-negative, so padding an insult with harmless words does not cancel it out.
Stems let a small labelled set generalize to rare word forms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    xxhash64,
)

from finishline.llm.ascent import maximise_with_adam
from finishline.llm.batches import (
    segments_to_binary,
    find_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    text_slices,
    release_memory_after,
)
from finishline.llm.char_model import (
    SPACE,
    Alphabet,
    CharModel,
    code_points,
    train_char_models,
)
from finishline.llm.deobfuscation import Deobfuscator
from finishline.llm.frames import id_column, materialize, text_column
from finishline.runtime import require_columns

STEM_LENGTHS = range(3, 9)
# Longer texts match cues by chance, so the model can learn a length penalty above this word count.
LONG_TEXT_WORDS = 200

_L1_PENALTY, _L2_PENALTY = 0.3, 0.03


@dataclass(frozen=True)
class CueCounts:
    """Sparse document-term counts in coordinate (COO) format.

    Cue ``cues[i]`` occurs ``counts[i]`` times in text ``texts[i]``. ``n_words`` is the word count
    of each text.
    """

    texts: np.ndarray
    cues: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def design(self, n_cues: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix as (rows, columns, values): cues, excess length, intercept."""
        all_rows = np.arange(len(self.n_words))
        excess_length = np.log(np.maximum(self.n_words / LONG_TEXT_WORDS, 1))
        return (
            np.concatenate([self.texts, all_rows, all_rows]),
            np.concatenate([self.cues, np.repeat([n_cues, n_cues + 1], len(all_rows))]),
            np.concatenate(
                [np.log2(1 + self.counts), -excess_length, -np.ones(len(all_rows))]
            ),
        )


class WordFeatures:
    """Hashed word and stem features for a batch of lowercase texts."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        text_list = texts.to_pylist()
        symbols = alphabet.symbols[code_points(" ".join(text_list) + " ")]
        is_letter = symbols != SPACE
        starts, stops = (
            np.flatnonzero(is_letter != np.roll(is_letter, 1)).reshape(-1, 2).T
        )
        self.n_words = np.diff(
            np.searchsorted(starts, lengths_to_offsets([len(t) + 1 for t in text_list]))
        )
        dict_array = segments_to_binary(
            symbols[is_letter], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        self._codes = dict_array.indices.to_numpy()
        self._n_distinct = len(dict_array.dictionary)

        vocabulary = dict_array.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.arange(self._n_distinct)
        feature_groups = [
            (
                word_ids,
                np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64),
            )
        ]
        positions = np.empty(len(word_ids), np.int64)
        stems = np.zeros(len(word_ids), np.uint64)
        positions[self._codes] = starts
        for length in range(1, STEM_LENGTHS.stop):
            in_word = is_letter[positions]
            word_ids = word_ids[in_word]
            positions = positions[in_word]
            stems = stems[in_word]
            stems = mix64(stems + symbols[positions])
            positions = positions + 1
            if length in STEM_LENGTHS:
                feature_groups.append((word_ids, stems))
        self._owners, self.features = map(np.concatenate, zip(*feature_groups))

    def count(self, cues: np.ndarray) -> CueCounts:
        """Count the occurrences of each cue in each text. ``cues`` must be sorted."""
        is_cue, cue_indices = find_sorted(cues, self.features)
        word_ids = self._owners[is_cue]
        cue_indices = cue_indices[np.argsort(word_ids, kind="stable")]
        cues_per_word = np.bincount(word_ids, minlength=self._n_distinct)

        match_positions = np.flatnonzero(cues_per_word[self._codes])
        codes = self._codes[match_positions]
        text_indices = np.repeat(np.arange(len(self.n_words)), self.n_words)[
            match_positions
        ]
        matched_cues = cue_indices[
            concat_ranges(
                lengths_to_offsets(cues_per_word)[codes], cues_per_word[codes]
            )
        ]
        pair_keys = (
            np.repeat(text_indices, cues_per_word[codes]) * (len(cues) + 1)
            + matched_cues
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        return CueCounts(*np.divmod(pair_keys, len(cues) + 1), counts, self.n_words)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with sorted cue hashes and one weight per :meth:`CueCounts.design` column."""

    language_model: CharModel
    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array, deobfuscator: Deobfuscator) -> np.ndarray:
        counts = WordFeatures(deobfuscator.restore(texts), deobfuscator.alphabet).count(
            self.cues
        )
        return _predict_probabilities(counts.design(len(self.cues)), self.weights)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_cues: int = 4096,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on the labelled subset.

    ``labels`` has ``doc_id`` and ``toxic`` columns. The classifier is fitted on at most
    ``max_labelled`` documents, sampled by id hash. Feature selection keeps up to ``max_cues`` of
    the most predictive words and stems, limited to ``max_entries`` (document, cue) pairs in total.

    Labels that are not 0 or 1, or have a null id, are ignored. Texts are deduplicated, and
    conflicting labels resolve to 1. Without toxic examples, all scores stay below 0.5.
    """
    require_columns(docs, ["doc_id", "text"], "Learning toxicity")
    require_columns(labels, ["doc_id", "toxic"], "Learning toxicity")
    models = train_char_models(docs.select(lit("corpus").alias("label"), "text"))
    language_model = models.get("corpus") or CharModel.of(
        np.empty(0, np.uint64), np.empty(0)
    )

    valid_labels_df = labels.select(id_column(), col("toxic").try_cast("int")).dropna()
    valid_labels_df = valid_labels_df.filter(col("toxic").isin(0, 1))
    sample_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = sample_df.orderBy(xxhash64("doc_id")).limit(max_labelled)
    examples_df = (
        docs.select(id_column(), "text")
        .join(broadcast(sample_df), "doc_id")
        .withColumn("text", deobfuscate_text(language_model))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples_df = materialize(examples_df, "examples")

    cues = _select_features(examples_df, max_cues, max_entries)
    counts, targets = _collect_cue_counts(examples_df, cues, max_labelled)
    return ToxicityModel(language_model, cues, _fit(counts, targets, len(cues)))


def deobfuscate_text(language_model: CharModel, column: str = "text") -> Column:
    """Lowercase and deobfuscate a text column. Nulls become empty strings."""

    @arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(language_model)
        for texts in release_memory_after(batches):
            yield pa.concat_arrays(
                [deobfuscator.restore(texts[rows]) for rows in text_slices(texts)]
            )

    return restore(text_column(column))


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the probability that each text is toxic, independently of other rows.

    Texts are never truncated. Null and empty texts get the score of a text with no cues, and
    identical texts get identical scores.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.language_model)
        for texts in release_memory_after(batches):
            scores = [
                model.scores(texts[rows], deobfuscator) for rows in text_slices(texts)
            ]
            yield pa.array(np.concatenate(scores))

    return score(text_column(column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns.

    Rows are scored independently, even with null or duplicate ids. Empty input gives empty output.
    """
    require_columns(docs, ["text"], "Filtering toxicity")
    return docs.filter(toxicity_score(model) < threshold)


def _select_features(
    examples_df: DataFrame, max_cues: int, max_entries: int
) -> np.ndarray:
    """Return the sorted hashes of the words and stems most strongly associated with toxicity."""
    n_examples, n_toxic = examples_df.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    toxic_freq, doc_freq = col("toxic"), col("n")
    top_features = (
        examples_df.mapInArrow(
            _count_document_frequencies, "feature long, toxic long, n long"
        )
        .groupBy("feature")
        .agg(F.sum(toxic_freq).alias("toxic"), F.sum(doc_freq).alias("n"))
        .filter((toxic_freq > 1) & (toxic_freq * n_examples > doc_freq * n_toxic))
        .orderBy(desc(toxic_freq / (doc_freq + 4)), "feature")
        .limit(max_cues)
        .toArrow()
    )
    within_budget = np.cumsum(top_features["n"].to_numpy()) <= max_entries
    return np.sort(top_features["feature"].to_numpy().view(np.uint64)[within_budget])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each word and stem, per batch slice."""
    alphabet = Alphabet()
    for batch in slice_batches(batches):
        words = WordFeatures(batch["text"], alphabet)
        features = np.sort(pa.array(words.features).unique())
        cue_counts = words.count(features)
        toxic_cues = cue_counts.cues[batch["toxic"].to_numpy()[cue_counts.texts] == 1]
        doc_freqs = (
            np.bincount(indices, minlength=len(features))
            for indices in (toxic_cues, cue_counts.cues)
        )
        yield pa.record_batch(
            [features.view(np.int64), *doc_freqs], ["feature", "toxic", "n"]
        )


def _collect_cue_counts(
    examples_df: DataFrame, cues: np.ndarray, max_rows: int
) -> tuple[CueCounts, np.ndarray]:
    """Collect cue counts and labels to the driver. The raw text stays on the executors."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in slice_batches(batches):
            cue_counts = WordFeatures(batch["text"], alphabet).count(cues)
            offsets = lengths_to_offsets(
                np.bincount(cue_counts.texts, minlength=len(batch))
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (cue_counts.cues, cue_counts.counts)
            ]
            columns = [batch["draw"], batch["toxic"], cue_counts.n_words, *list_arrays]
            yield pa.record_batch(
                columns, ["draw", "toxic", "n_words", "cues", "counts"]
            )

    schema = "draw long, toxic int, n_words long, cues array<long>, counts array<long>"
    features_df = examples_df.withColumn("draw", xxhash64("text")).mapInArrow(
        featurize, schema
    )
    table = features_df.orderBy("draw").limit(max_rows).toArrow()
    text_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["cues"]).to_numpy()
    )
    flattened = (pc.list_flatten(table[name]).to_numpy() for name in ("cues", "counts"))
    return (
        CueCounts(text_indices, *flattened, table["n_words"].to_numpy()),
        table["toxic"].to_numpy(),
    )


def _fit(counts: CueCounts, targets: np.ndarray, n_cues: int) -> np.ndarray:
    """Fit with an elastic-net penalty. Only the intercept is unpenalized and may be negative."""
    design = rows, columns, values = counts.design(n_cues)
    is_constrained = np.arange(n_cues + 2) <= n_cues

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = targets - _predict_probabilities(design, weights)
        penalty = is_constrained * (_L1_PENALTY + _L2_PENALTY * weights)
        return np.bincount(columns, residuals[rows] * values, len(weights)) - penalty

    non_toxic_odds = (len(targets) - targets.sum() + 10) / (targets.sum() + 1)
    initial_weights = np.where(is_constrained, 0, np.log(non_toxic_odds))
    lower_bounds = np.where(is_constrained, 0, -np.inf)
    return maximise_with_adam(
        compute_gradient,
        initial_weights,
        steps=300,
        first_rate=0.15,
        lowest=lower_bounds,
    )


def _predict_probabilities(
    design: tuple[np.ndarray, ...], weights: np.ndarray
) -> np.ndarray:
    rows, columns, values = design
    return np.exp(-np.logaddexp(0, -np.bincount(rows, weights[columns] * values)))
