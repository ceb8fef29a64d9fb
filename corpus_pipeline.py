"""Tokenize a raw corpus after toxicity filtering, exact and near deduplication, and benchmark decontamination.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermart.llm.bpe import Tokenizer, round_trip
from tickermart.llm.decontamination import drop_contaminated
from tickermart.llm.documents import Corpus, sanitize_text
from tickermart.llm.exact_dedup import drop_exact_duplicates
from tickermart.llm.jaccard_join import drop_near_duplicates
from tickermart.llm.toxicity import drop_toxic, train_chain
from tickermart.scratch import scratch_scope, store_result
from tickermart.session import get_or_create_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus's labelled documents."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(docs, train_chain(corpus.documents, corpus.labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and a lossless flag for whether the ids decode back to the sanitized text."""
    metric_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "lossless": F.col("decoded") == sanitize_text(),
    }
    return (
        round_trip(docs, Tokenizer.load()).withColumns(metric_columns).drop("decoded")
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materializing each stage's output in the shared directory.

    Null text is treated as empty: it is never toxic, contaminated or a near duplicate, exact deduplication
    keeps one such document, and it has no tokens. Long texts are not truncated. Duplicate rows are reduced
    to one. Extra columns pass through regardless of name or value, except those overwritten by the last
    stage. Empty input produces empty output.
    """
    return _run_stages(len(PIPELINE_STAGES), spark, sf_dir)


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus",
        help="the folder with the tables documents, labels and benchmark; it is only read",
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents as Parquet"
    )
    args = parser.parse_args(argv)
    run(get_or_create_session(), args.corpus).write.parquet(args.output)


def _run_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first n_stages stages. Intermediate results are deleted once the output is materialized."""
    if n_stages == 0:
        return Corpus(spark, sf_dir).documents
    name, stage = PIPELINE_STAGES[n_stages - 1]
    return store_result(
        spark,
        name,
        lambda: stage(spark, _run_stages(n_stages - 1, spark, sf_dir), sf_dir),
    )


if __name__ == "__main__":
    main()
