"""Queries that run each text operator on a full corpus directory and return an easily audited result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermart.llm.bpe import Tokenizer, round_trip
from tickermart.llm.chat import build_chat_examples
from tickermart.llm.decontamination import find_leaks
from tickermart.llm.documents import Corpus, in_fold
from tickermart.llm.exact_dedup import group_exact_duplicates
from tickermart.llm.jaccard_join import group_near_duplicates
from tickermart.llm.pii import detect_pii
from tickermart.llm.pii_labelers import PII_TYPES
from tickermart.llm.ppm import PpmModel
from tickermart.llm.quality import score_quality, train_quality_model
from tickermart.llm.scoring import score_documents
from tickermart.llm.toxicity import score_toxicity, train_chain
from tickermart.llm.unigram import UnigramModel
from tickermart.llm.warc_captures import assemble_captures
from tickermart.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from tickermart.scratch import new_scratch_path, store

# Pages have no timestamp, so use a fixed one to keep the archives reproducible.
CRAWL_TIME = datetime(2024, 2, 1)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the `certain` spans, and all spans as kind:start:end."""

    def format_spans(spans_sql: str) -> str:
        return f"concat_ws(',', transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    certain_types = [pii_type.name for pii_type in PII_TYPES if pii_type.certain]
    return detect_pii(Corpus(spark, sf_dir).documents).documents.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{name}'))) AS n_{name}"
            for name in certain_types
        ),
        f"sha2({format_spans('filter(spans, span -> span.certain)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a toxicity flag and per-category probabilities for each document."""
    corpus = Corpus(spark, sf_dir)
    return score_toxicity(
        corpus.documents, train_chain(corpus.documents, corpus.labels)
    )


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with all previous turns as context."""
    return build_chat_examples(Corpus(spark, sf_dir).conversations).written_out()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return one row per page."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(Corpus(spark, sf_dir).pages, archive_dir, CRAWL_TIME)
    page_id_sql = (
        rf"regexp_extract(string(get(metadata, 0).payload), '{PAGE_ID_FIELD}: (\\S*)')"
    )
    pages = store(
        assemble_captures(
            read_records(spark, archive_dir, with_bodies=False)
        ).selectExpr(
            f"try_cast({page_id_sql} AS bigint) AS page_id",
            "coalesce(revisited.payload_bytes, response.payload_bytes) AS payload_bytes",
            "response.payload_digest",
            "response.record_type",
            "response.intact AND size(requests) = 1 AS complete",
            "capture_id",
            "coalesce(revisited.record_id, capture_id) AS stored_in",
        )
    )
    return pages.join(
        pages.selectExpr("capture_id AS stored_in", "page_id AS stored_page"),
        "stored_in",
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', stored_page, NULL) AS refers_to",
        "complete",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM model and a unigram baseline trained on an 80% split."""
    docs = Corpus(spark, sf_dir).documents
    held_out = in_fold(1, folds=5)
    unigram_model = UnigramModel.train(docs.where(~held_out))
    ppm_model = PpmModel.train(docs.where(~held_out))
    return score_documents(docs, words=unigram_model, bytes=ppm_model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_events").alias("n_tokens"),
        F.col("words.n_known"),
        F.lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        F.expr("-bytes.log10_p * log2(10) / bytes.n_events AS bits_per_byte"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a contamination flag for each document, with the matched benchmark items and their containment."""
    corpus = Corpus(spark, sf_dir)
    leaks = (
        find_leaks(corpus.documents, corpus.benchmark)
        .groupBy("doc_id")
        .agg(
            F.expr("max(containment) AS containment"),
            F.expr("sort_array(collect_set(struct(item_id, containment))) AS leaks"),
        )
    )
    return (
        corpus.documents.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(containment, 0) AS containment",
            "coalesce(leaks, array()) AS leaks",
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(1, folds=3)
    model = train_quality_model(
        corpus.documents, corpus.labels.where(~held_out), metadata=["n_chars"]
    )
    return score_quality(corpus.documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(
        Corpus(spark, sf_dir).documents, Tokenizer.load(), packed=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring ASCII case."""
    return group_exact_duplicates(Corpus(spark, sf_dir).documents).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with 3-word shingle Jaccard similarity >= 0.9."""
    near_duplicates = group_near_duplicates(
        Corpus(spark, sf_dir).documents, width=3, threshold=0.9
    )
    return near_duplicates.members.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )
