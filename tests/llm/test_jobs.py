"""Tests for the corpus jobs: SQL parity, empty inputs and the end-to-end pipeline."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import jaccard, jobs, jobs_sql
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tests.test_retries import losing_shuffle_output, inject_task_failure

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

REFERENCE_QUERIES = {
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.near_duplicate_embeddings: jobs_sql.EMBEDDING_GROUPS,
    jobs.near_duplicate_documents: jobs_sql.DOCUMENT_GROUPS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, data, job):
    assert_matches_sql(job(spark, data), REFERENCE_QUERIES[job], data)


@pytest.mark.parametrize(
    "job",
    [
        jobs.nearest_embeddings,
        jobs.personal_data_report,
        jobs.document_licenses,
        jobs.quality_scores,
        jobs.near_duplicate_embeddings,
        jobs.token_round_trip,
        jobs.page_texts,
        jobs.packed_conversations,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, small_data, tmp_path, job):
    for source in Path(small_data).glob("*.parquet"):
        pq.write_table(pq.read_schema(source).empty_table(), tmp_path / source.name)
    assert job(spark, str(tmp_path)).collect() == []


def test_chat_digests_handles_empty_input(table):
    assert jobs.chat_digests(table("conv_id long, record string", [])).collect() == []


def test_pipeline_applies_all_stages(spark, data, tmp_path, vocabulary_file):
    docs, labels = (
        pd.read_parquet(f"{data}/{name}.parquet") for name in ("documents", "labels")
    )
    high_quality_docs = docs.merge(labels).query("quality == 1 and n_chars > 2000")
    clean_text, other_text = (
        " ".join(reversed(text.split(" "))) for text in high_quality_docs.text[:2]
    )
    # The email address and corrupted text are synthetic test data.
    injected_texts = {
        -5: clean_text,
        -4: clean_text,
        -3: clean_text + " And a little more.",
        -2: other_text + " Write to someone@example.com today.",
        -1: other_text.replace(" ", "### "),
    }
    injected_docs = pd.DataFrame(
        {
            "doc_id": list(injected_texts),
            "text": list(injected_texts.values()),
            "n_chars": 0,
        }
    )
    pd.concat([docs, injected_docs, injected_docs]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels.to_parquet(tmp_path / "labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    decoded_texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(doc_chunks.token_ids), "<u4")[:-1].tolist()
        )
        for doc_id, doc_chunks in chunks.groupby("doc_id")
    }
    assert injected_texts.keys() & decoded_texts.keys() == {-5, -2}
    assert decoded_texts[-5] == clean_text and decoded_texts[-2].endswith(
        " Write to <EMAIL> today."
    )
    retention_rates = labels.doc_id.isin(decoded_texts).groupby(labels.quality).mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.8


def test_redaction_updates_n_chars_only_for_modified_rows(spark, table):
    # The email address is synthetic test data.
    unchanged_rows = [
        (None, None, None, None, None),
        (1, "", "en", "s", 7),
        (1, "", "en", "s", 7),
    ]
    docs_df = table(
        DOCUMENT_SCHEMA, [*unchanged_rows, (2, "to a@example.com", None, "s", 16)]
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs_df, "")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df, [*unchanged_rows, (2, "to <EMAIL>", None, "s", 10)])


def test_null_and_duplicate_empty_rows_are_packed_as_eos_tokens(spark, table):
    docs_df = table(
        DOCUMENT_SCHEMA, [(None, None, None, None, None), *[(1, "", "en", "s", 0)] * 2]
    )
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, docs_df.selectExpr("*", "9 AS length"), ""
    )
    actual_df = packed_df.select("doc_id", "length", "token_ids")
    assert_same_rows(actual_df, [(doc_id, 1, b"\1\0\0\0") for doc_id in (None, 1, 1)])


def test_deduplication_recovers_from_task_failures_and_lost_shuffle_output(
    spark, documents, sample_texts
):
    shingle_sets = list(map(brute_force.shingles, sample_texts.values()))
    expected = brute_force.components(
        len(shingle_sets), brute_force.jaccard_pairs(shingle_sets)
    )
    docs_df = inject_task_failure(
        documents(sample_texts.values()).repartition(4, "doc_id")
    )
    with losing_shuffle_output(spark):
        actual = collect_rows(
            jaccard.find_near_duplicate_groups(docs_df).drop("n_shingles")
        )
    assert_same_rows(actual, enumerate(expected))
