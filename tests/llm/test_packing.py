import math
import random

import numpy as np
import pytest

from finishline.errors import FinishlineError
from finishline.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from finishline.llm.tokenizing import ID_TYPE, load_encoding
from tests.llm.corpora import make_dataframe, make_edge_case_rows, sort_rows
from tests.llm.test_tokens import encode_with_reference_tokenizer

LENGTH_SCHEMA = "item long, length long"


def count_sequences(packed_df, capacity: int) -> int:
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    pieces_pdf = packed_df.select("sequence_id", "offset", "length").toPandas()
    pieces_pdf = pieces_pdf.sort_values(["sequence_id", "offset", "length"])
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (end_offsets == pieces_pdf.offset + pieces_pdf.length).all() and (
        end_offsets <= capacity
    ).all()
    return pieces_pdf.sequence_id.nunique()


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([6, 7, 3, 5, 4, 1], 10) == ([0, 1, 1, 3, 0, 3], [0, 0, 7, 0, 6, 5])


def test_tree_merge_combines_underfilled_leaf_bins(spark):
    rng = random.Random(14)
    rows = [(n, rng.randint(1, 20)) for n in range(1500)]
    packed_df = pack_pieces(
        make_dataframe(spark, rows, LENGTH_SCHEMA),
        capacity=1000,
        leaf_rows=25,
        fan_in=4,
    )
    assert sort_rows(packed_df.select("item", "length")) == rows
    # Each of the 60 leaves fills a quarter of one bin.
    assert count_sequences(packed_df, 1000) <= 24


def test_sequence_count_is_near_lower_bound(spark):
    rng = random.Random(15)
    rows = [
        (n, min(math.ceil(rng.lognormvariate(6.3, 1.2)), 4096)) for n in range(20_000)
    ]
    packed_df = pack_pieces(
        make_dataframe(spark, rows, LENGTH_SCHEMA), capacity=4096, leaf_rows=4000
    )
    assert (
        count_sequences(packed_df, 4096)
        <= 1.002 * sum(length for _, length in rows) / 4096
    )


def test_treats_null_lengths_as_zero_and_rejects_oversized_pieces(spark):
    packed_df = pack_pieces(
        make_dataframe(spark, [(1, None), (2, 8)], LENGTH_SCHEMA), capacity=8
    )
    assert packed_df.select("sequence_id").distinct().count() == 1
    with pytest.raises(FinishlineError, match="does not fit"):
        pack_pieces(make_dataframe(spark, [(1, 9)], LENGTH_SCHEMA), capacity=8)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, odd):
    encoding = load_encoding(spark, "word_bpe_49k.json", end_id=1)
    packed_df = pack_documents(odd, encoding, 4096)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 4096)

    actual = []
    for piece in packed_df.drop("ids").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[piece.offset :]
        actual.append(
            (piece.doc_id, piece.piece, piece.start, ids[: piece.length].tolist())
        )
    expected_ids = encode_with_reference_tokenizer(
        encoding, [row[1] or "" for row in make_edge_case_rows()]
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], start // 4096, start, ids[start : start + 4096])
        for row, ids in zip(make_edge_case_rows(), expected_ids)
        for start in range(0, len(ids), 4096)
    )
    assert pack_documents(odd.limit(0), encoding, 4096).isEmpty()
