"""End-to-end tests for the queries on full corpus directories."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
import tokenizers

from tests.building import collect_row_counts
from tests.comparing import assert_same_rows, run_sql
from tickermart.crosscheck import get_reference_sql, load_statement
from tickermart.llm import cli, queries
from tickermart.llm.bpe import DEFAULT_VOCABULARY
from tickermart.llm.documents import Corpus, in_fold
from tickermart.llm.toxicity import score_toxicity, train_chain

QUERIES_WITH_SQL = [
    queries.exact_copies,
    queries.near_copy_components,
    queries.archived_pages,
]
QUERIES_WITHOUT_SQL = [
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.chat_examples,
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.token_digests,
]
DETERMINISTIC_PII_TYPES = ("email", "ip", "card", "phone")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def load_texts(spark, corpus_dir: str) -> dict[int, str]:
    return {
        row.doc_id: row.text or ""
        for row in Corpus(spark, corpus_dir).documents.collect()
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, odd_corpus, query):
    assert_same_rows(
        query(spark, odd_corpus).toArrow(),
        run_sql(get_reference_sql(query), odd_corpus),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    cli.main(["chat_examples", odd_corpus, str(tmp_path / "examples")])
    replies_df = Corpus(spark, odd_corpus).conversations.where("role = 'assistant'")
    loss_span_expr = "substring(text, loss_start + 1, loss_end - loss_start)"
    examples_df = spark.read.parquet(str(tmp_path / "examples")).selectExpr(
        "conv_id", loss_span_expr
    )
    assert collect_row_counts(examples_df) == collect_row_counts(
        replies_df, "conv_id", "text"
    )


def test_unigram_baseline_matches_sql(spark, odd_corpus):
    scores = queries.language_model_scores(spark, odd_corpus).toArrow()
    assert scores["held_out"].to_pylist() == [
        zlib.crc32(b"%d" % n) % 5 == 1 for n in scores["doc_id"].to_pylist()
    ]
    held_out = scores.filter(scores["held_out"])
    expected = run_sql(
        load_statement("llm", "word_baseline_scores"), odd_corpus, held_out=held_out
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    assert 1 < pc.approximate_median(held_out["bits_per_byte"]).as_py() < 3.5


def test_token_digests_match_tokenizers_library(spark, odd_corpus):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    expected = {}
    for doc_id, text in load_texts(spark, odd_corpus).items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        expected[
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(text.encode()),
        ] = 1
    assert collect_row_counts(queries.token_digests(spark, odd_corpus)) == expected


def test_pii_counts_and_digest_match_deterministic_spans(spark, odd_corpus):
    rows = queries.personal_data_spans(spark, odd_corpus).collect()
    texts = load_texts(spark, odd_corpus)
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        spans = {
            pii_type: [
                span for span in row.spans.split(",") if span.startswith(f"{pii_type}:")
            ]
            for pii_type in DETERMINISTIC_PII_TYPES
        }
        assert row[1:6] == (
            *map(len, spans.values()),
            sha256(",".join(sum(spans.values(), [])).encode()),
        )
        assert row.n_email == texts[row.doc_id].count("@")


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, sample_snapshot
):
    items = Corpus(spark, sample_snapshot).benchmark.collect()
    texts = load_texts(spark, sample_snapshot)
    expected = {
        doc_id: [item.item_id for item in items if item.text in text]
        for doc_id, text in texts.items()
    }
    rows = queries.benchmark_leaks(spark, sample_snapshot).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks if leak.containment == 1]
        for row in rows
    } == expected
    assert (
        0
        < sum(map(bool, expected.values()))
        <= sum(row.contaminated for row in rows)
        < len(rows) / 10
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_snapshot):
    scores_df = queries.quality_scores(spark, sample_snapshot).join(
        Corpus(spark, sample_snapshot).labels, "doc_id"
    )
    counts = collect_row_counts(scores_df.where("held_out"), "quality", "predicted")
    assert counts[0, 0] > 10 * counts[0, 1] and counts[1, 1] > 50 * counts[1, 0]


def test_toxicity_classifier_accuracy_on_held_out_documents(spark, data_dir):
    corpus = Corpus(spark, str(data_dir / "sf0.1"))
    is_held_out = in_fold(1, folds=3)
    chain = train_chain(corpus.documents, corpus.labels.where(~is_held_out))
    scores_df = score_toxicity(
        corpus.documents.where(is_held_out), chain
    ).withColumnRenamed("toxic", "found")
    counts = collect_row_counts(
        scores_df.join(corpus.labels, "doc_id"), "toxic", "found"
    )
    assert (
        counts[1, True] > 9 * counts[1, False]
        and counts[0, False] > 200 * counts[0, True]
    )
