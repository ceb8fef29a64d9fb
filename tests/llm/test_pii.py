"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.building import documents, get_executed_plan
from tickermart.llm import pii
from tickermart.llm.label_model import SpanClassifier
from tickermart.llm.pii import detect_pii
from tickermart.scratch import store


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


DETERMINISTIC_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def spans_by_id(spark, texts) -> list[list]:
    result_df = detect_pii(documents(spark, enumerate(texts))).documents
    return [row.spans for row in result_df.orderBy("doc_id").collect()]


def test_deterministic_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        " ",
        " ",
        "-",
        "+",
        "+49 (30) ",
        "1",
        "007",
        "256",
        "1.2.3",
    ]
    fragments += ["é", "\U0001f600", "\n", "4111 1111 1111 1111", "1234567"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    type_counts = Counter()
    for text, spans in zip(texts, spans_by_id(spark, texts), strict=True):
        expected = [
            (pii_type, *match.span(), match[0])
            for pii_type, (pattern, is_valid) in DETERMINISTIC_PII_TYPES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [span[:4] for span in spans if span.certain] == expected
        type_counts.update(pii_type for pii_type, *_ in expected)
    assert min(type_counts[pii_type] for pii_type in DETERMINISTIC_PII_TYPES) > 20


def test_label_model_resolves_ambiguous_matches(spark):
    cases = {
        "Dear Maria Garcia, welcome.": [("name", "Maria Garcia")],
        "Write to jo [at] example [dot] org today.": [
            ("spelled_email", "jo [at] example [dot] org")
        ],
        "Please call (202) 555-0143 soon.": [("local_phone", "(202) 555-0143")],
        "Please call +1 (202) 555-0143 soon.": [("phone", "+1 (202) 555-0143")],
        "My SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "IBAN: DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "The client 2001:db8::7 logged in.": [("ipv6", "2001:db8::7")],
        "Ship it to 12 Madeup Street please.": [("address", "12 Madeup Street")],
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': [
            ("credential", "0a1b2c3d4e5f6a7b8c9d0e1f")
        ],
        "See commit 9f8e7d6c5b4a39281706f5e4 or quarterly_report_2024_final.": [],
        "We saw the Grand Canyon and 3 Big Rocks at 1200:30:15.": [],
        "Your order 800-555-0143 and serial 999-00-1234 of model XX12 ABCD EFGH 1234 shipped.": [],
    }
    actual = [
        [(span.kind, span.value) for span in spans]
        for spans in spans_by_id(spark, cases)
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_handles_edge_cases_and_long_inputs_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        pii, "store", lambda df: plans.append(get_executed_plan(df)) or store(df)
    )
    long_text = " x ".join(
        fragment * 100_000 for fragment in ("a", "1", "1 ", "1-", "+1 (")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} a@b{'.c' * 100_000}"),
        (4, "a@b.c " * 20_000),
    ]
    rows += [(5, "1.2.3.4"), (5, "1.2.3.4"), (None, "x 1.2.3.4")]
    result_df = detect_pii(documents(spark, rows)).documents
    actual = Counter(
        (row.doc_id, len(row.spans), row.spans[-1].end if row.spans else 0)
        for row in result_df.collect()
    )
    n_spans = {1: 0, 2: 0, 4: 20_000}
    assert actual == Counter(
        (doc_id, n_spans.get(doc_id, 1), len((text or "").strip()))
        for doc_id, text in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_executed_plan(result_df)])
    )


def test_learns_reliabilities_and_feature_weights_without_labels():
    rng = np.random.default_rng(0)
    features = rng.integers(2, size=(100_000, 2))
    true_labels = np.where(
        rng.random(len(features)) < 0.15 + 0.4 * features[:, 0], 1, -1
    )[:, None]
    votes = np.where(
        rng.random((len(features), 3)) < [0.95, 0.8, 0.65], true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < [0.9, 0.6, 0.7]
    combinations, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )
    model = SpanClassifier.fit(combinations[:, :3], combinations[:, 3:], counts)
    assert model.reliabilities == pytest.approx([0.95, 0.8, 0.65], abs=0.04)
    assert model.trait_weights[0] > 5 * abs(model.trait_weights[1])
