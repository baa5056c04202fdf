import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from finishline.errors import FinishlineError
from finishline.llm import tokenizing
from finishline.llm.dac import AddressableCodes
from finishline.llm.token_files import TokenFile, read_token_files, write_token_files
from finishline.llm.tokenizing import ID_TYPE, load_encoding
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"ab Z'sé.,!?*1|<\n\r\t\x00\x1c\x85\xa0İΣ中",
    *map(chr, [0x301, 0x1680, 0x180E, 0x2003, 0x2028, 0x205F, 0x3000, 0xFDD0, 0x1F600]),
    "'ll",
    "  ",
    "<|endoftext|>",
]


def encode_to_lists(encoding, texts: list[str]) -> list[list[int]]:
    batches = encoding.encode_batches([pa.record_batch({"text": texts})])
    return [
        doc_tokens.tolist()
        for _, ids, offsets in batches
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]


def encode_with_reference_tokenizer(encoding, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoding.definition)
    results = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [[*result.ids, encoding.end_id] for result in results]


@pytest.fixture(scope="module")
def encoding(spark):
    return load_encoding(spark, "byte_bpe_50k.json", end_id=0)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 300_000)
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(10_000)
    ]
    encoding = load_encoding(spark, file, end_id=7)
    assert encoding.cuts_words
    assert encode_to_lists(encoding, texts) == encode_with_reference_tokenizer(
        encoding, texts
    )
    assert encode_to_lists(encoding, ["", ""]) == [[7], [7]]


def test_falls_back_to_full_text_when_tokenizer_does_not_split_on_words(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "unsplit.json"))
    encoding = load_encoding(spark, "unsplit.json", end_id=0, folder=str(tmp_path))
    texts = ["It's one, two.\nThree", "", "x"]
    assert not encoding.cuts_words
    assert encode_to_lists(encoding, texts) == encode_with_reference_tokenizer(
        encoding, texts
    )
    with pytest.raises(FinishlineError, match="no tokenizer"):
        load_encoding(spark, "missing.json", end_id=0, folder=str(tmp_path))


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 20_001])
def test_addressable_codes_support_random_access(count):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    codes = AddressableCodes.encode(values)
    indices = rng.permutation(count)
    assert (codes.decode() == values).all() and (
        codes.take(indices) == values[indices]
    ).all()
    with pytest.raises(IndexError):
        codes.take([count])


def test_token_files_store_tokens_in_doc_id_order(spark, encoding, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (n, generate_text(n, n % 9))
        for n in random.Random(13).sample(range(-500, 9500), 10_000)
    ]
    manifest_df = write_token_files(
        make_dataframe(spark, rows), encoding, str(tmp_path), file_tokens=1000
    )
    expected_ids = encode_with_reference_tokenizer(
        encoding, [text for _, text in sorted(rows)]
    )
    token_stream = np.concatenate(expected_ids)

    loaded_rows = read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [
        np.frombuffer(row.ids, ID_TYPE).tolist() for row in loaded_rows
    ] == expected_ids
    assert [row.start + row.n_tokens for row in loaded_rows] == np.cumsum(
        list(map(len, expected_ids))
    ).tolist()

    entries = manifest_df.orderBy("start").collect()
    assert len(entries) > len({entry.part for entry in entries}) > 1
    for entry in entries:
        token_file = TokenFile(np.memmap(tmp_path / "shards" / entry.file, mode="r"))
        indices = np.random.default_rng(0).integers(0, entry.n_tokens, 200)
        assert (
            token_file.tokens_at(indices) == token_stream[entry.start + indices]
        ).all()
        assert (
            token_file.document(1).tolist()
            == expected_ids[token_file.doc_ids()[1].as_py() + 500]
        )
    with pytest.raises(ValueError, match="incomplete"):
        TokenFile((tmp_path / "shards" / entries[0].file).read_bytes()[:-100])
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(make_dataframe(spark, rows), encoding, str(tmp_path))


def test_edge_case_rows_round_trip(spark, odd, encoding, tmp_path):
    write_token_files(odd, encoding, str(tmp_path))
    loaded_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    decode = Tokenizer.from_str(encoding.definition).decode
    decoded_rows = [
        (row.doc_id, decode(np.frombuffer(row.ids, ID_TYPE)[:-1].tolist()))
        for row in loaded_rows
    ]
    expected = sort_rows(
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
    )
    assert sort_rows(decoded_rows) == expected
    assert [doc_id for doc_id, _ in decoded_rows] == [doc_id for doc_id, _ in expected]


def test_handles_empty_input(spark, odd, encoding, tmp_path):
    assert write_token_files(odd.limit(0), encoding, str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
