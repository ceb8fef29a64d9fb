import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.building import documents, ascii_lower, random_text, split_words
from tickermart.llm.ppm import PpmModel
from tickermart.llm.scoring import score_documents
from tickermart.llm.unigram import UnigramModel

ORDER = 3
RNG = random.Random(0)
TRAINING_TEXTS = [
    *(random_text(RNG, 40, 300) for _ in range(20)),
    "Abracadabra",
    "abracadabra",
    "été\0",
    "",
    None,
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[-7:],
    "abrazo cadabra",
    "\U0001f600 unheard of",
    random_text(RNG, 15_000),
]


def iter_contexts_and_bytes(text: str | None):
    data = b"\xff" * ORDER + ascii_lower(text).encode() + b"\xfe"
    for pos in range(ORDER, len(data)):
        yield [data[pos - depth : pos] for depth in range(ORDER, -1, -1)], data[pos]


def build_reference_trie(texts) -> dict[bytes, Counter]:
    """Build PPM counts with update exclusion, stopping at the longest context that has already seen the byte."""
    trie = defaultdict(Counter)
    for text in texts:
        for contexts, byte in iter_contexts_and_bytes(text):
            for context in contexts:
                trie[context][byte] += 1
                if trie[context][byte] > 1:
                    break
    return dict(trie)


def log10_p(trie: dict[bytes, Counter], text: str | None) -> float:
    total = 0.0
    for contexts, byte in iter_contexts_and_bytes(text):
        excluded = set()
        for counts in filter(None, map(trie.get, contexts)):
            denominator = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            total += math.log10(counts.get(byte, len(counts)) / denominator)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.fixture(scope="module")
def models(spark) -> dict:
    docs_df = documents(spark, enumerate(TRAINING_TEXTS))
    return {
        "bytes": PpmModel.train(docs_df, ORDER),
        "words": UnigramModel.train(docs_df),
    }


@pytest.mark.parametrize(
    "common_events", [0, 50, 10**6], ids=["all joined", "some joined", "all in tasks"]
)
def test_scores_match_reference_ppm_and_unigram_models(spark, models, common_events):
    rows = [*enumerate(SCORING_TEXTS), (0, SCORING_TEXTS[0]), (None, "no id")]
    scored_rows = score_documents(
        documents(spark, rows), common_events, **models
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )

    trie = build_reference_trie(TRAINING_TEXTS)
    word_counts = Counter(
        word for text in TRAINING_TEXTS for word in [*split_words(text), " "]
    )
    denominator = word_counts.total() + 0.5 * (len(word_counts) + 1)
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        token_counts = [word_counts[word] for word in [*split_words(text), " "]]
        assert row.bytes.n_events == len((text or "").encode()) + 1
        assert row.bytes.log10_p == pytest.approx(log10_p(trie, text), rel=1e-9)
        assert row.words[:2] == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.words.log10_p == pytest.approx(
            sum(math.log10((count + 0.5) / denominator) for count in token_counts),
            rel=1e-9,
        )


def test_probabilities_sum_to_one_for_each_context(spark, models):
    contexts = [
        int.from_bytes(context)
        for context in (b"bra", b"zra", b"zza", b"zzz", b"\xff\xff\xff")
    ]
    events_df = spark.range(256).select(
        "id", F.explode(F.lit(contexts)).alias("context")
    )
    events_df = events_df.selectExpr("context AS given", "256L * context + id AS event")
    totals_df = (
        models["bytes"]
        .with_probabilities(events_df)
        .groupBy("given")
        .agg(F.expr("sum(pow(10, log10_p))"))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_untrained_model_assigns_uniform_probabilities(spark):
    [row] = score_documents(
        documents(spark, [(1, "abc")]), bytes=PpmModel.train(documents(spark, []))
    ).collect()
    assert tuple(row.bytes) == pytest.approx((4, 0, -4 * math.log10(256)))
