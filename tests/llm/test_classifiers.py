"""Tests for the toxicity classifier chain and the quality model. All texts, including toxic words, are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_row_counts
from tests.llm.building import documents, random_text
from tickermart.llm import toxicity
from tickermart.llm.arrays import Ragged, sigmoid
from tickermart.llm.factorisation import FactorisationMachine
from tickermart.llm.logistic import fit_logistic
from tickermart.llm.quality import score_quality, train_quality_model
from tickermart.llm.toxicity import drop_toxic, fit_chain, score_toxicity, train_chain
from tickermart.llm.training import Features, collect_sample, sample_labelled_docs

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, "!!!"),
    (-4, "twice"),
    (-4, "twice"),
    (None, "no id"),
]


def to_sparse_features(matrix: np.ndarray) -> Features:
    rows, columns = np.nonzero(matrix)
    return Features(
        Ragged.of_sizes(columns, np.count_nonzero(matrix, axis=1)),
        matrix[rows, columns],
    )


def random_toxic_text(
    rng: random.Random, n_words: int, insult: bool, threat: bool
) -> str:
    words = random_text(rng, n_words).split()
    for stem in ["zorbling"] * insult + ["quashel"] * threat:
        words += [
            stem + rng.choice("abcdefghij") * rng.randrange(3)
            for _ in range(2 + n_words // 50)
        ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(0)
    labels = [
        (n, int(n % 7 == 0), int(n % 11 == 0), int(n % 7 == 0 or n % 11 == 0))
        for n in range(500)
    ]
    docs = [
        (n, random_toxic_text(rng, rng.randrange(20, 300), insult, threat))
        for n, insult, threat, _ in labels
    ]
    labels += [
        (-1, 0, 0, 0),
        (-2, None, 0, 1),
        (-4, 0, 0, 0),
        (None, 1, 1, 1),
        labels[0],
    ]
    labels = make_df(spark, "doc_id bigint, insult int, threat int, toxic int", labels)
    return train_chain(
        documents(spark, docs + EDGE_CASE_ROWS),
        labels,
        ["insult", "threat", "toxic"],
        cues={},
    )


def test_chain_classifies_unseen_documents(spark, chain):
    rng = random.Random(1)
    cases = [
        (n, insult, threat)
        for n in (15, 100, 60_000)
        for insult in (False, True)
        for threat in (False, True)
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(random_toxic_text(rng, *case) for case in cases)),
        chain,
    )
    predictions = [
        (row.p_insult > 0.5, row.p_threat > 0.5, row.toxic)
        for row in scored_df.orderBy("doc_id").collect()
    ]
    assert predictions == [
        (insult, threat, insult or threat) for _, insult, threat in cases
    ]
    assert min(chain.weights[-1][-2:]) > 0


def test_toxicity_filter_preserves_edge_case_rows_and_columns(spark, chain):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "You ZORBLING!")])
    assert collect_row_counts(
        score_toxicity(docs, chain).where("score = 0"), "doc_id"
    ) == Counter([(-1,), (-2,), (-3,)])
    assert collect_row_counts(drop_toxic(docs, chain)) == collect_row_counts(
        docs.where("NOT doc_id <=> 1")
    )


def test_downstream_models_train_on_out_of_fold_probabilities(monkeypatch):
    # Each row has a unique feature, so a model memorizes its training rows and has no signal for held-out rows.
    labels = np.tile(np.arange(40)[:, None] // 4 % 2, 2)
    inputs = []
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda features, *args: inputs.append(features)
        or fit_logistic(features, *args),
    )
    first_weights, _ = fit_chain(to_sparse_features(np.eye(40)), labels, 40, folds=4)
    assert sigmoid(first_weights) == pytest.approx(labels[:, 0], abs=0.1)
    assert inputs[-1].values[inputs[-1].columns.values == 40] == pytest.approx(
        [0.5] * 40
    )


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.5)
    labels = rng.random(300) < sigmoid(matrix @ np.arange(-3, 3))
    weights = fit_logistic(to_sparse_features(matrix), labels, np.ones(6))
    assert matrix.T @ (sigmoid(matrix @ weights) - labels) + weights == pytest.approx(
        np.zeros(6), abs=0.02
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20, 7)) * (rng.random((20, 7)) < 0.4)
    parameters = rng.normal(size=(7, 4))
    factors = parameters[:, 1:]
    interactions = sum(
        factors[i] @ factors[j] * matrix[:, i] * matrix[:, j]
        for i, j in combinations(range(7), 2)
    )
    assert FactorisationMachine(parameters).logits(
        to_sparse_features(matrix)
    ) == pytest.approx(matrix @ parameters[:, 0] + interactions)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = to_sparse_features(rng.normal(size=(9, 4)))
    labels = rng.integers(2, size=9)
    parameters = rng.normal(size=(4, 3))

    def loss(step: np.ndarray) -> float:
        logits = FactorisationMachine(parameters + step.reshape(4, 3)).logits(features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    numerical_grad = [(loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(12)]
    assert FactorisationMachine(parameters).gradient(features, labels)[
        1
    ].ravel() == pytest.approx(numerical_grad, abs=1e-6)


def test_quality_model_learns_text_metadata_interaction(spark):
    # The label is the XOR of containing symbols and having the code genre, so the classes are not linearly separable.
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 30).replace(" ", " {} " if n % 2 else " "))
        for n in range(400)
    ]
    docs = documents(spark, rows).withColumn(
        "genre", F.expr("if(doc_id % 4 < 2, 'code', NULL)")
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 IN (1, 2)) AS quality")
    model = train_quality_model(docs, labels.where("doc_id < 300"), metadata=["genre"])
    scored_df = score_quality(docs, model).join(labels, "doc_id").where("doc_id >= 300")
    assert collect_row_counts(
        scored_df.selectExpr("int(score >= 0.5) = quality AS is_right")
    ) == {(True,): 100}


def test_quality_model_scores_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(random.Random(0), 100_000)),
        (2, "x" * 500_000),
    ]
    docs = documents(spark, rows).withColumn("size", F.length("text"))
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(1, 1), (2, 0), (-1, 0), (-3, None), (-4, 1), (None, 1)],
    )
    scored_rows = score_quality(
        docs, train_quality_model(docs, labels, ["size"])
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score == scores[row.doc_id] <= 1 for row in scored_rows
    )
    assert scores[1] > 0.5 > scores[2]


def test_empty_labels_produce_neutral_scores(spark):
    docs = documents(spark, [(1, "some text")])
    labels = make_df(spark, "doc_id bigint, quality int, toxic int", [])
    assert collect_row_counts(
        score_quality(docs, train_quality_model(docs, labels)), "score"
    ) == {(0.5,): 1}
    assert collect_row_counts(
        score_toxicity(docs, train_chain(docs, labels)), "toxic", "score"
    ) == {(False, 0.5): 1}


@pytest.mark.parametrize(
    ("max_rows", "max_cells", "expected"), [(10, 1000, 10), (50, 21, 7)]
)
def test_sample_respects_row_and_cell_limits(spark, max_rows, max_cells, expected):
    features_expr = (
        "named_struct('columns', array(1, 2), 'values', array(1F, 1F)) AS features"
    )
    ids = spark.range(100).withColumnRenamed("id", "doc_id")
    sample = sample_labelled_docs(
        ids.selectExpr("doc_id", features_expr),
        ids.withColumn("label", F.lit(1)),
        max_rows,
    )
    assert list(map(len, collect_sample(sample, max_cells))) == [expected, expected]
