"""Tests for the corpus pipeline. All texts, including the toxic phrases, are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.building import make_df, collect_row_counts
from tests.llm.building import documents, apply_random_edits, random_text
from tickermart.llm.documents import Corpus
from tickermart.scratch import get_checkpoint_dir, store
from tickermart.sources.filesystem import Folder


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 30)
    long_text = random_text(rng, 50_000)
    texts = {
        n: random_text(rng, 120) + " you zorbling idiot" * (n < 30) for n in range(200)
    }
    texts |= {
        200: texts[100].upper(),
        201: apply_random_edits(rng, texts[101], 1),
        202: f"{long_text} {benchmark_text}",
        203: long_text[::-1],
    }
    texts |= {
        204: None,
        205: "",
        206: f"{random_text(rng, 90)} You ZORBLING idiot!",
        None: "a row without an id",
    }
    rows = [*texts.items(), (102, texts[102])]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(
            spark,
            "doc_id bigint, toxic int",
            [(n, int(n < 30)) for n in range(150)] + [(150, None)],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, benchmark_text), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs_df = Corpus(spark, str(tmp_path)).documents
    expected = Counter(rows)
    *filters, (_, tokenize) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), removed_ids in zip(
        filters, [[*range(30), 206], [100, 102, 204], [201], [202]], strict=True
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        expected -= Counter((doc_id, texts[doc_id]) for doc_id in removed_ids)
        assert docs_df.columns == tables["documents"].columns
        assert collect_row_counts(docs_df, "doc_id", "text") == expected
    tokenized_df = tokenize(spark, docs_df, str(tmp_path)).selectExpr(
        "lossless", "(n_tokens = 0) = (text = '')", "row_key"
    )
    assert collect_row_counts(tokenized_df) == {
        (True, True, "theirs"): expected.total()
    }


def test_empty_corpus_returns_empty_result_and_cleans_up_intermediate_checkpoints(
    spark, empty_corpus
):
    def list_checkpoints() -> set[str]:
        return {
            entry.name for entry in Folder(spark, get_checkpoint_dir(spark)).entries()
        }

    before = list_checkpoints()
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns[-3:] == ["token_ids", "n_tokens", "lossless"]
        and result_df.isEmpty()
    )
    assert [name.partition("-")[0] for name in list_checkpoints() - before] == ["bpe"]
