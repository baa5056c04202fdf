"""The insults and their obfuscated spellings in this file are synthetic test data."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from finishline.llm.char_model import ORDER, SPACE, SYMBOL_BITS
from finishline.llm.deobfuscation import Deobfuscator, readings
from finishline.llm.toxicity import drop_toxic, toxicity_score, train_toxicity_model
from tests.llm.corpora import make_dataframe, sort_rows, generate_text

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id long, toxic int"
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0SER": "loser",
    "worthle$$": "worthless",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "st*pid": "stupid",
    "loooooserrr": "loser",
    "iiddiioott": "idiot",
    "5-t-u-p-1-d": "stupid",
    "stuupid": "stupid",
    "iidiot": "idiot",
    "id iot": "idiot",
    "1d 10t": "idiot",
    "st up id": "stupid",
    "worth less": "worthless",
    "i. d. i. o. t": "idiot",
    "i--d--i--o--t": "idiot",
    "wor\N{ZERO WIDTH SPACE}thlessssss": "worthless",
}


def make_text_with_words(seed, words: list[str], length: int = 40) -> str:
    all_words = generate_text(seed, length).split() + words
    random.Random(seed).shuffle(all_words)
    return " ".join(all_words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (n, make_text_with_words(n, rng.choices(INSULTS, k=2 * (n % 4 == 0))))
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(500)] + [
        (None, 1),
        (501, None),
        (502, 7),
        (0, 0),
    ]
    return train_toxicity_model(
        make_dataframe(spark, rows), make_dataframe(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def restorer(model):
    return Deobfuscator(model.language_model)


def test_restores_obfuscated_words_and_only_lowercases_other_text(restorer):
    texts = [f"Bake {obfuscated}, limo!" for obfuscated in OBFUSCATIONS] + [
        "",
        "Pay 100 (or 3.5%)!!! a b",
    ]
    expected = [f"bake {word}, limo!" for word in OBFUSCATIONS.values()] + [
        "",
        texts[-1].lower(),
    ]
    assert restorer.restore(pa.array(texts)).to_pylist() == expected


def test_viterbi_finds_minimum_cost_path(model):
    exact_decoder = Deobfuscator(model.language_model, beam=math.inf)

    def compute_path_cost(path) -> float:
        history, ngrams = [0] * ORDER + [SPACE], []
        for symbol in (
            int(exact_decoder.alphabet.symbols[ord(text)]) for text, _ in path if text
        ):
            if (symbol, history[-1]) != (SPACE, SPACE):
                history.append(symbol)
                ngrams.append(
                    sum(s << (SYMBOL_BITS * n) for n, s in enumerate(history[-ORDER:]))
                )
        model_cost = model.language_model.costs(np.array(ngrams, np.uint64)).sum()
        return model_cost + sum(channel_cost for _, channel_cost in path)

    rng = random.Random(10)
    spans = ["".join(rng.choices("1d0tta.$ ", k=rng.randint(1, 7))) for _ in range(40)]
    for span, decoded in zip(spans, exact_decoder.decode(spans)):
        costs = {}
        for path in product(*map(readings, " " + span, span + "\n")):
            text = "".join(text for text, _ in path[:-1])
            costs[text] = min(costs.get(text, math.inf), compute_path_cost(path))
        assert costs[decoded] == pytest.approx(min(costs.values()), abs=1e-3)


def test_drops_obfuscated_insults_and_keeps_clean_texts(spark, model):
    toxic_texts = [
        make_text_with_words(word, [word] * 2) for word in [*INSULTS, *OBFUSCATIONS]
    ]
    toxic_texts.append(generate_text("padding", 50_000) + " 1d10t l0ser")
    clean_texts = [generate_text(f"clean{n}", 1 + 10 * n) for n in range(50)]
    filtered_df = drop_toxic(
        make_dataframe(spark, enumerate(toxic_texts + clean_texts)), model
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean_texts)


def test_edge_case_rows_pass_filter_unchanged(odd, model):
    assert sort_rows(drop_toxic(odd, model)) == sort_rows(odd)
    assert drop_toxic(odd.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [0, 100])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, odd, rows):
    model = train_toxicity_model(
        odd.limit(rows), make_dataframe(spark, [(1, 0), (3, 0)], LABEL_SCHEMA)
    )
    scores = [row[0] for row in odd.select(toxicity_score(model)).collect()]
    assert len(scores) == odd.count() and all(0 <= score < 0.5 for score in scores)
