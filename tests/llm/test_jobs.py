"""Integration tests for the LLM jobs and the corpus pipeline on the sample tables."""

import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from finishline.llm import jobs, jobs_sql
from finishline.llm.mixing import WORD_PATTERN
from finishline.llm.tokenizing import ID_TYPE, load_encoding
from finishline.sources.tables import read_table, write_table
from tests.comparing import assert_matches_sql
from tests.llm.corpora import make_dataframe
from tests.llm.test_packing import count_sequences
from tests.llm.test_tokens import encode_with_reference_tokenizer


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, jobs_sql.EXACT_COPIES),
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["exact_copies", "nearest_embeddings"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)


def test_source_mix_meets_targets_within_half_a_document(spark, sample_dir):
    result_pdf = (
        jobs.source_mix(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert result_pdf["size"].tolist() == [
        len(re.findall(WORD_PATTERN, text)) for text in result_pdf.text
    ]
    assert (result_pdf.taken <= 2 * result_pdf["size"]).all()
    source_stats = result_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * result_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2 + 1
    ).all()


def test_page_texts_extracts_article_blocks(spark, sample_dir):
    result_pdf = (
        jobs.page_texts(spark, sample_dir).toPandas().merge(table(sample_dir, "pages"))
    )
    assert len(result_pdf) == len(table(sample_dir, "pages"))
    for row in result_pdf.itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    result_pdf = jobs.document_languages(spark, sample_dir).toPandas()
    result_pdf = result_pdf.merge(table(sample_dir, "documents"))
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98


def test_toxicity_error_rates_on_held_out_documents(spark, sample_dir):
    result_pdf = (
        jobs.toxicity_scores(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    flagged_rate = result_pdf[result_pdf.held_out].groupby("toxic").predicted.mean()
    assert flagged_rate[0] < 0.03 and flagged_rate[1] >= 0.7


def test_token_checksums_match_reference_tokenizer(spark, sample_dir):
    texts = table(sample_dir, "documents").sort_values("doc_id").text.tolist()
    expected_ids = encode_with_reference_tokenizer(
        load_encoding(spark, "byte_bpe_50k.json", end_id=0), texts
    )
    result_pdf = jobs.token_files(spark, sample_dir).toPandas().sort_values("doc_id")
    assert result_pdf.ids_crc32.tolist() == [
        zlib.crc32(np.array(ids, ID_TYPE)) for ids in expected_ids
    ]
    assert (
        result_pdf.start == result_pdf.n_tokens.cumsum() - result_pdf.n_tokens
    ).all()


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, tmp_path):
    docs_df = read_table(spark, sample_dir, "documents")
    snapshots = [docs_df.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_table(stage(spark, docs_df, sample_dir), str(tmp_path), name)
        snapshots.append(docs_df.toPandas())
    raw, non_toxic, line_deduped, near_deduped, mixed, packed = snapshots

    assert all(list(pdf) == list(raw) for pdf in snapshots[:-1])
    labels = table(sample_dir, "labels")
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.99 and retention_rate[1] < 0.1
    assert line_deduped.n_chars.sum() < non_toxic.n_chars.sum()
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert near_deduped.text.is_unique and len(near_deduped) > 0.95 * len(line_deduped)
    words_before, words_after = (
        pdf.text.str.count(WORD_PATTERN).sum() for pdf in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert sorted(packed[packed.piece == 0].doc_id) == sorted(mixed.doc_id)
    assert count_sequences(docs_df, 4096) <= 1.01 * packed.length.sum() / 4096 + 1


@pytest.mark.parametrize("rows", [0, 100])
def test_pipeline_handles_edge_case_and_empty_input(spark, odd, tmp_path, rows):
    write_table(odd.limit(rows), str(tmp_path), "documents")
    write_table(
        make_dataframe(spark, [(1, 0), (None, 1)], "doc_id long, toxic int"),
        str(tmp_path),
        "labels",
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (count_sequences(packed_df, 4096) > 0) == (rows > 0)
