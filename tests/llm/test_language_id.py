from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from finishline.llm.char_model import (
    ORDER,
    SYMBOL_BITS,
    Alphabet,
    CharModel,
    train_char_models,
)
from finishline.llm.language_id import identify_languages, train_language_identifier
from tests.llm.corpora import SYLLABLES, make_dataframe, sort_rows, generate_text

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[:8], *"ung sch ein keit ör".split()],
    "cc": "да ни ко ва ст ли про".split(),
    "dd": list("山川日月火水木金土"),
}


def reference_kneser_ney_probability(ngram_counts: Counter, gram: tuple) -> float:
    """Compute the interpolated Kneser-Ney probability of the n-gram's last symbol recursively."""
    if not gram:
        return 2.0**-SYMBOL_BITS
    lower_order_prob = reference_kneser_ney_probability(
        Counter(seen[1:] for seen in ngram_counts), gram[1:]
    )
    successor_counts = [
        count for seen, count in ngram_counts.items() if seen[:-1] == gram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(ngram_counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.95)
    return (
        max(ngram_counts[gram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def symbols(gram: int) -> tuple:
    return tuple(
        int(gram) >> (SYMBOL_BITS * position) & 0xFFF for position in range(ORDER)
    )


def train_single_char_model(spark, texts: list[str], **train_kwargs) -> CharModel:
    train_df = make_dataframe(
        spark, [("aa", text) for text in texts], "label string, text string"
    )
    return train_char_models(train_df, **train_kwargs)["aa"]


def total_next_symbol_probability(model: CharModel, gram: int) -> float:
    next_symbols = np.arange(1, 2**SYMBOL_BITS, dtype=np.uint64) << (
        SYMBOL_BITS * (ORDER - 1)
    )
    return np.exp(-model.costs(next_symbols | gram >> SYMBOL_BITS)).sum()


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(f"{lang}{n}", 5 + n % 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(300)
    ]
    rows += [(None, "aa"), ("123", "ee"), ("unlabelled words", None)]
    return train_language_identifier(
        make_dataframe(spark, rows, "text string, lang string")
    )


def test_char_model_matches_reference_kneser_ney(spark):
    alphabet = Alphabet()
    texts = [generate_text(1, 80), "", generate_text(2, 40)]
    train_ngrams, _ = alphabet.ngrams(pa.array(texts))
    model = train_single_char_model(spark, texts)
    query_ngrams, offsets = alphabet.ngrams(pa.array(["", "Bake,  LIMO... qx", "12"]))
    assert offsets.tolist() == [0, 0, len("bake limo qx "), len("bake limo qx ")]
    expected = [
        reference_kneser_ney_probability(
            Counter(map(symbols, train_ngrams)), symbols(gram)
        )
        for gram in query_ngrams
    ]
    assert np.exp(-model.costs(query_ngrams)) == pytest.approx(expected, rel=1e-4)
    for gram in query_ngrams:
        assert total_next_symbol_probability(model, gram) == pytest.approx(1, abs=1e-3)


def test_context_counts_include_pruned_ngrams(spark):
    """The context "abcd" is followed by "x" half the time, even if rare endings are pruned."""
    texts = [
        "abcdx " * 2000,
        *(f"abcd{ending} " * 100 for ending in "efghijklmnopqrstuvwy"),
    ]
    model = train_single_char_model(spark, texts, max_ngrams=45)
    frequent, pruned = (
        Alphabet().ngrams(pa.array([word]))[0][4:5] for word in ("abcdx", "abcde")
    )
    assert len(model.ngram_costs.hashes) <= 45 and not model.ngram_costs.find(pruned)[0]
    assert np.exp(-model.costs(frequent)) == pytest.approx(0.5, abs=0.05)
    for gram in Alphabet().ngrams(pa.array(["abcdx abcde"]))[0]:
        assert total_next_symbol_probability(model, gram) == pytest.approx(1, abs=1e-3)


def test_max_ngrams_keeps_most_frequent_ngrams(spark):
    rows = [("aa", generate_text(n, 50)) for n in range(50)] + [("aa", "often " * 500)]
    model = train_char_models(
        make_dataframe(spark, rows, "label string, text string"), max_ngrams=100
    )["aa"]
    assert len(model.ngram_costs.hashes) <= ORDER * 100
    assert model.costs(Alphabet().ngrams(pa.array(["often " * 50]))[0]).mean() < 0.2


def test_large_language_is_not_pruned_when_trained_with_many_small_ones(spark):
    text = generate_text(1, 3000)
    rows = [(text, "aa"), *(("da", f"small{n}") for n in range(400))]
    identifier = train_language_identifier(
        make_dataframe(spark, rows, "text string, lang string")
    )
    found, _ = identifier.models["aa"].ngram_costs.find(
        Alphabet().ngrams(pa.array([text]))[0]
    )
    assert found.all()


def test_identifies_language_of_unseen_texts(spark, identifier):
    langs = list(LANGUAGES) * 100
    rows = [
        (n, generate_text(f"new{n}", 8 + n % 30, LANGUAGES[lang]))
        for n, lang in enumerate(langs)
    ]
    predictions = (
        identify_languages(make_dataframe(spark, rows), identifier)
        .toPandas()
        .sort_values("doc_id")
    )
    assert predictions.lang_pred.tolist() == langs
    assert predictions.score.between(0.5, 1).all() and predictions.score.mean() > 0.95
    assert predictions.rejected.mean() < 0.05


def test_rejects_unknown_languages(spark, identifier):
    rows = [
        (1, generate_text(1, 30, "wy qu xh ck yj".split())),
        (2, generate_text(2, 30, "αλ φα βη τα".split())),
    ]
    predictions = identify_languages(make_dataframe(spark, rows), identifier).collect()
    assert all(row.rejected and row.lang_pred in LANGUAGES for row in predictions)


def test_handles_edge_case_rows(odd, identifier):
    predictions_df = identify_languages(odd, identifier)
    undetermined_df = predictions_df.where("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert sort_rows(undetermined_df) == [(None, 0), (3, 0), (4, 0), (5, 0)]
    assert predictions_df.where("lang_pred = 'aa' AND NOT rejected").count() == 6
    assert set(train_language_identifier(odd).models) == {"aa", "bb"}


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_dataframe(
        spark,
        [(1, "same", "zz"), (2, "same", "mm")],
        "doc_id long, text string, lang string",
    )
    predictions_df = identify_languages(
        docs_df, train_language_identifier(docs_df)
    ).select("lang_pred", "score")
    assert sort_rows(predictions_df) == [("mm", 0.5), ("mm", 0.5)]


def test_handles_empty_input_and_empty_training_data(odd, identifier):
    assert identify_languages(odd.limit(0), identifier).isEmpty()
    predictions_df = identify_languages(odd, train_language_identifier(odd.limit(0)))
    assert {row.lang_pred for row in predictions_df.collect()} == {"und"}
