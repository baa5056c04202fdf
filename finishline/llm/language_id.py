"""Identify languages by selecting the character model with the lowest per-symbol cross-entropy.

A tenth of the labelled texts is held out of training to calibrate two parameters: the sharpness
(inverse temperature) that converts cross-entropies to probabilities, and the outlier threshold
above which a text is rejected as matching none of the known languages.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from finishline.llm.batches import segment_sums, slice_batches
from finishline.llm.char_model import Alphabet, CharModel, train_char_models
from finishline.llm.frames import id_column, text_column
from finishline.runtime import require_columns

UNDETERMINED = "und"
# Languages with fewer texts than this skip calibration, as they need every text for training.
_MIN_CALIBRATION_TEXTS = 20
_MAX_CALIBRATED_LANGUAGES = 1024
# Beyond this many symbols, a text's topic affects its cross-entropy more than sampling noise does.
_OUTLIER_LENGTH_CAP = 1000
_SHARPNESS_GRID = np.geomspace(0.05, 20, 53)

Models = Mapping[str, CharModel]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``usual_entropies`` holds each language's median cross-entropy on its calibration texts, or NaN
    if it had none. A text is rejected if its length-scaled excess is above ``most_surprise``.
    """

    models: Models
    sharpness: float
    usual_entropies: np.ndarray
    most_surprise: float

    def verdicts(self, texts: pa.Array, alphabet: Alphabet) -> dict[str, pa.Array]:
        entropies, lengths = _cross_entropies(self.models, texts, alphabet)
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        probabilities = np.exp(
            _log_probabilities(entropies, lengths, self.sharpness).max(axis=1)
        )
        outlier_scores = _outlier_score(
            min_entropies - self.usual_entropies[best_indices], lengths
        )
        has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        languages = pa.array([*self.models, UNDETERMINED])
        return {
            "lang_pred": languages.take(
                np.where(has_no_letters, len(self.models), best_indices)
            ),
            "score": pa.array(np.where(has_no_letters, 0.0, probabilities)),
            "cross_entropy": pa.array(min_entropies, mask=has_no_letters),
            "rejected": pa.array(
                has_no_letters | (outlier_scores > self.most_surprise)
            ),
        }


def train_language_identifier(
    docs: DataFrame,
    false_reject_rate: float = 0.005,
    max_ngrams: int | None = None,
    max_calibration_texts: int = 20_000,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, ignoring rows whose ``lang`` is null.

    The models are trained on every text outside the 10% calibration split, including duplicate
    rows. Calibration fits on the scores of at most ``max_calibration_texts`` distinct texts,
    and rejects roughly a ``false_reject_rate`` fraction of texts in a known language.
    """
    require_columns(docs, ["text", "lang"], "Learning languages")
    label = col("label")
    texts = docs.select(
        col("lang").cast("string").alias("label"), text_column()
    ).dropna()
    # Split by text hash so that duplicates cannot leak from training into calibration.
    in_holdout = pmod(xxhash64("text"), lit(10)) == 0
    top_languages = texts.filter(~in_holdout).groupBy(label).count()
    top_languages = top_languages.filter(col("count") >= _MIN_CALIBRATION_TEXTS)
    top_languages = top_languages.orderBy(desc("count"), label).take(
        _MAX_CALIBRATED_LANGUAGES
    )
    is_calibration = in_holdout & label.isin([row.label for row in top_languages])

    models = train_char_models(texts.filter(~is_calibration), max_ngrams)
    calibration_texts = texts.filter(is_calibration & label.isin(list(models)))
    scored = _collect_scored_sample(calibration_texts, models, max_calibration_texts)
    if not scored.num_rows:
        return LanguageIdentifier(models, 1.0, np.full(len(models), np.nan), np.inf)
    return _calibrate(models, scored, false_reject_rate)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per row.

    ``score`` is the probability of ``lang_pred`` among the known languages, and ``cross_entropy``
    is in nats per symbol. ``rejected`` flags texts that are outliers even for that language.

    Texts that are null or have no letters are labelled ``und`` and rejected with score 0, as are
    all texts if there are no trained models. Ties are broken by language name. Texts are never
    truncated, and rows are scored independently, even with null or duplicate ids. Empty input
    returns an empty result. Other columns are not read.
    """
    require_columns(docs, ["doc_id", "text"], "Language identification")
    if not identifier.models:
        return docs.select(
            id_column(),
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            lit(None).cast("double").alias("cross_entropy"),
            lit(True).alias("rejected"),
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in slice_batches(batches):
            predictions = identifier.verdicts(batch["text"], alphabet)
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    return docs.select(id_column(), text_column()).mapInArrow(predict, schema)


def _cross_entropies(
    models: Models, texts: pa.Array, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, languages) cross-entropy matrix and each text's length in symbols."""
    ngrams, offsets = alphabet.ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    totals = [
        segment_sums(model.costs(distinct)[codes], offsets) for model in models.values()
    ]
    lengths = np.diff(offsets)
    return np.column_stack(totals) / np.maximum(lengths, 1)[:, None], lengths


def _log_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute log-softmax over languages. Logits scale by sqrt(length) because n-grams overlap."""
    logits = (
        sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies.min(axis=1)[:, None] - entropies)
    )
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _outlier_score(excess_entropy: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return excess_entropy * np.sqrt(np.minimum(lengths, _OUTLIER_LENGTH_CAP))


def _collect_scored_sample(
    texts: DataFrame, models: Models, max_texts: int
) -> pa.Table:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in slice_batches(batches):
            entropies, lengths = _cross_entropies(models, batch["text"], alphabet)
            columns = [
                batch["draw"],
                batch["label"],
                pa.array(list(entropies)),
                lengths,
            ]
            yield pa.record_batch(columns, ["draw", "label", "entropies", "length"])

    scored = texts.withColumn("draw", xxhash64("text", "label")).mapInArrow(
        score, "draw long, label string, entropies array<double>, length long"
    )
    scored = scored.filter(col("length") > 0).dropDuplicates(["draw"])
    return scored.orderBy("draw").limit(max_texts).toArrow()


def _calibrate(
    models: Models, scored: pa.Table, false_reject_rate: float
) -> LanguageIdentifier:
    entropies = pc.list_flatten(scored["entropies"]).to_numpy().reshape(-1, len(models))
    labels = pc.index_in(scored["label"], pa.array(list(models))).to_numpy()
    lengths = scored["length"].to_numpy()
    rows = np.arange(scored.num_rows)

    def loss(sharpness: float) -> float:
        # Regularization keeps sharpness finite when all calibration texts are classified correctly.
        return (
            sharpness
            - _log_probabilities(entropies, lengths, sharpness)[rows, labels].sum()
        )

    label_entropies = entropies[rows, labels]
    median_entropies = np.full(len(models), np.nan)
    for language in np.unique(labels):
        median_entropies[language] = np.median(label_entropies[labels == language])
    outlier_scores = _outlier_score(label_entropies - median_entropies[labels], lengths)
    outlier_threshold = np.quantile(
        outlier_scores, 1 - false_reject_rate, method="higher"
    )
    sharpness = min(_SHARPNESS_GRID, key=loss)
    return LanguageIdentifier(
        models, float(sharpness), median_entropies, float(outlier_threshold)
    )
