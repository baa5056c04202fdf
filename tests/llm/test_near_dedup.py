import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from finishline.llm import near_dedup, probminhash
from finishline.llm.components import connected_components
from finishline.llm.near_dedup import drop_near_duplicates, near_duplicates
from finishline.llm.probminhash import ShingleBags
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def weights(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    starts = range(max(len(words) - width + 1, 1))
    counts = Counter(tuple(words[start : start + width]) for start in starts)
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pair_counts.items())
        for (xi, yi), n in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(rows) -> list[tuple]:
    bags = {doc_id: weights(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left, right in combinations(bags, 2):
        if probability_jaccard(bags[left], bags[right]) >= 0.8 - 1e-9:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build duplicates, near-threshold variants, an edit chain and texts sharing only a passage."""
    rng = random.Random(6)
    texts = [generate_text("copy", 30)] * 20 + [generate_text("copy", 30).upper()]
    texts += [
        apply_random_edits(generate_text("crowd", 100), rng, rng.randint(1, 3))
        for _ in range(60)
    ]
    texts += [
        generate_text("passage", 60) + " " + generate_text(n, rng.randint(3, 40))
        for n in range(40)
    ]
    texts.append(generate_text("chain", 100))
    for _ in range(9):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_clusters_match_brute_force(spark, no_broadcasts):
    rows = make_near_duplicate_corpus()
    assert sort_rows(
        near_duplicates(make_dataframe(spark, rows))
    ) == brute_force_clusters(rows)


def test_clusters_match_brute_force_with_single_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_CHUNK_BYTES", 5000)
    monkeypatch.setattr(
        near_dedup,
        "band_buckets",
        lambda signatures, _: np.zeros((len(signatures), 1), int),
    )
    rows = make_near_duplicate_corpus()
    assert sort_rows(
        near_duplicates(make_dataframe(spark, rows))
    ) == brute_force_clusters(rows)


def test_signature_collision_rate_matches_probability_jaccard():
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices("abcdefghijkl", range(1, 13), k=n))
        for n in (1, 4, 9, 40, 400)
    ]
    bags = ShingleBags.of(pa.array(texts), width=1)
    signatures = bags.signatures(4096)
    for left, right in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            weights(texts[left], 1), weights(texts[right], 1)
        )
        actual = probminhash.probability_jaccard(bags.bag(left), bags.bag(right))
        assert actual == pytest.approx(expected)
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            expected, abs=0.03
        )
    single_doc_signatures = ShingleBags.of(pa.array(texts[3:4]), width=1).signatures(
        4096
    )
    assert (single_doc_signatures[0] == signatures[3]).all()


@pytest.mark.parametrize("task_links", [10, 1000])
def test_connected_components_on_path_and_star_graphs(spark, settings, task_links):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(8).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(100, 200)), (7, 7)]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    edges_df = make_dataframe(spark, edges, "a long, b long").repartition(3)
    assert sort_rows(connected_components(edges_df, task_links)) == expected


def test_edge_case_dedup_keeps_one_row_per_cluster_and_preserves_columns(odd):
    deduplicated_df = drop_near_duplicates(odd)
    rows = make_edge_case_rows()
    assert deduplicated_df.columns == odd.columns
    assert [row[:5] for row in sort_rows(deduplicated_df)] == sort_rows(
        [rows[0], *rows[3:6], *rows[8:]]
    )


def test_handles_empty_input(odd):
    assert near_duplicates(odd.limit(0)).isEmpty()
