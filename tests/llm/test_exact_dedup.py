import random

import pytest
from pyspark.sql.functions import length

from finishline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from tests.llm.corpora import make_dataframe, make_edge_case_rows, sort_rows


def brute_force_dedup(rows) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text, *_ in sort_rows(rows):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return sort_rows(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids, start=1)
    )


@pytest.mark.parametrize("digest", [sha256, length], ids=["strong", "colliding"])
def test_groups_by_text_regardless_of_hash_collisions(spark, no_broadcasts, digest):
    rng = random.Random(2)
    texts = ["hot"] * 8 + ["Hot", "hot ", "cold", "", None]
    rows = [(n, rng.choice(texts) if n % 3 else str(n * n)) for n in range(400)]
    assert sort_rows(
        exact_duplicates(make_dataframe(spark, rows), digest).drop("digest")
    ) == brute_force_dedup(rows)


def test_edge_case_rows_match_brute_force(odd):
    assert sort_rows(exact_duplicates(odd).drop("digest")) == brute_force_dedup(
        make_edge_case_rows()
    )


def test_deduplication_preserves_columns(odd):
    deduplicated_df = drop_exact_duplicates(odd.union(odd))
    assert deduplicated_df.columns == odd.columns
    assert [row[:5] for row in sort_rows(deduplicated_df)] == sort_rows(
        [*make_edge_case_rows()[2:5], *make_edge_case_rows()[6:]]
    )


def test_empty_input_returns_no_rows(odd):
    assert exact_duplicates(odd.limit(0)).isEmpty()
