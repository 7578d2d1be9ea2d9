"""PII detection tests. All names, numbers, addresses and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.label_model import estimate_reliabilities, fit_logistic
from starmart.llm.pii import find_candidates, find_pii
from tests.llm.support import make_docs_df, read_sample_rows
from tests.support import sort_rows, get_executed_plan, rows


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, texts: list[str], base: bool) -> list[list[tuple]]:
    detections = rows(find_pii(make_docs_df(spark, list(enumerate(texts)))))
    return [
        [(s.kind, s.start, s.end) for s in spans if s.base == base]
        for _, spans in detections
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in read_sample_rows(corpus_dir):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = rows(queries.personal_data(spark, corpus_dir))
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row[:-1] == expected_row[:-1]
        assert re.fullmatch(rf"{expected_row[-1]}(,?secret:\d+:\d+)*", actual_row[-1])


def test_base_detectors_use_leftmost_match_without_retry(spark):
    fragments = [
        *"@..+- ()_\n\x01😀a19",
        "255",
        "256",
        "007",
        "b.c",
        "1.2.3.4",
        "4111111111111111",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.2.3.4.5.6.7.8",
        "4111 1111-1111 1111",
        "+1 (555) 0100",
    ]
    assert collect_detected_spans(spark, texts, base=True) == [
        find_reference_spans(text) for text in texts
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "7" * 300_000,
        "1-" * 200_000,
        "a" * 300_000 + "@",
        "1.1 " + "1" * 300_000,
        "+1" + " " * 10**5,
    ]
    actual = collect_detected_spans(
        spark, [*long_runs, "a@b" + ".c" * 100_000, "a@b.c " * 30_000], base=True
    )
    assert actual[:-1] == [[]] * len(long_runs) + [[("email", 0, 200_003)]]
    assert actual[-1] == [("email", start, start + 5) for start in range(0, 180_000, 6)]


def test_classifier_detects_additional_pii_without_false_positives(spark):
    cases = {
        "Please ask Dr. Maria Schmidt about it.": [("name", "Maria Schmidt")],
        "Dear Zorblat Quux, welcome.": [("name", "Zorblat Quux")],
        "Call (415) 555-0132 today.": [("telephone", "(415) 555-0132")],
        "Her SSN is 219-09-9999.": [("ssn", "219-09-9999")],
        "Pay to DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "amex 378282246310005 expired": [("account", "378282246310005")],
        "He lives at 12 Old Mill Road, near us.": [("address", "12 Old Mill Road")],
        "jo [at] example [dot] org": [("mailbox", "jo [at] example [dot] org")],
        'token = "0123456789abcdef01234567"': [("secret", "0123456789abcdef01234567")],
        "Call +1 (415) 555-0132 today.": [],
        "The General Public License and the Quick Brown Fox.": [],
        "order 415 555 0132 and commit 0123456789abcdef01234567": [],
        "DE00 3704 0044 0532 0130 00, 000-12-3456, 4111111111111112, 978282246310005": [],
        "incomprehensibilities notwithstanding": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_detected_spans(spark, [*cases], base=False), strict=True
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_physical_plan_has_no_python_udfs(spark):
    docs_df = make_docs_df(spark, [(1, "a@b.c")])
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(find_candidates(docs_df))
        + get_executed_plan(find_pii(docs_df)),
    )


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    noisy_labels = np.where(
        rng.random((50_000, 5)) < true_reliabilities, true_labels, -true_labels
    )
    votes = noisy_labels * (rng.random((50_000, 5)) < 0.7)
    patterns, counts = np.unique(votes[:40_000], axis=0, return_counts=True)
    estimated, positive_probs = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)
    weights = fit_logistic(patterns, positive_probs, counts, prior=np.zeros(5))
    model_correct, majority_correct = (
        np.sign(votes @ w + 1e-9) == true_labels[:, 0] for w in (weights, np.ones(5))
    )
    assert model_correct[40_000:].mean() > majority_correct[40_000:].mean() + 0.03
