"""Tests for PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import math
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.llm import jobs, pii, semi_crf
from salescast.llm.pii_examples import generate_labelled_lines
from tests.llm import corpus, plain
from tests.support.compare import assert_same_rows

TEXT_FRAGMENTS = [
    *"@.-+ ()a1é",
    "0",
    "255",
    "256",
    "1.2.3.4",
    "b.org",
    "4111111111111111",
    "4111 1111 ",
    "+1 555",
    "0100",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert sorted(span[:3] for span in pii.find_pattern_spans(text)) == sorted(
        plain.find_pii_spans(text)
    )


def enumerate_label_paths(segments, n_labels, start=0):
    """Yield every set of non-overlapping labelled segments as a list of (segment, label) pairs."""
    yield []
    for row in np.flatnonzero(segments.starts >= start):
        for rest in enumerate_label_paths(
            segments, n_labels, segments.starts[row] + segments.lengths[row]
        ):
            yield from ([(row, label), *rest] for label in range(n_labels))


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, lengths = np.array(
        [
            (start, length)
            for start in range(5)
            for length in (1, 2, 3)
            if start + length <= 5
        ]
    ).T
    segments = semi_crf.Segments(starts, lengths, rng.integers(0, 30, (len(starts), 2)))
    model = semi_crf.Model(rng.normal(-0.5, 1, (30, 2)), rng.normal(0, 1.5, (2, 2)))

    def score_path(path):
        emission_score = sum(
            model.weights[segments.features[row], label].sum() for row, label in path
        )
        transition_scores = (
            model.transitions[a, b]
            for (i, a), (j, b) in pairwise(path)
            if starts[i] + lengths[i] == starts[j]
        )
        return emission_score + sum(transition_scores)

    paths = list(enumerate_label_paths(segments, 2))
    best_spans = [
        (starts[row], starts[row] + lengths[row], label)
        for row, label in max(paths, key=score_path)
    ]
    assert semi_crf.viterbi_decode(model, [segments]) == best_spans

    expected = np.zeros((len(starts), 2))
    normalizer = sum(math.exp(score_path(path)) for path in paths)
    for path in paths:
        for step in path:
            expected[step] += math.exp(score_path(path)) / normalizer
    assert semi_crf.compute_marginals(model, segments, np.array([0]))[
        0
    ] == pytest.approx(expected)


def test_default_model_precision_and_recall_on_held_out_lines():
    examples = list(generate_labelled_lines(1_500, seed=99))
    expected = {
        (line_index, *span)
        for line_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = set(
        pii.predict_spans(pii.default_model(), [line for line, _ in examples])
    )
    assert len(predicted & expected) >= 0.98 * max(len(predicted), len(expected))


def test_redacts_pii_and_preserves_other_text(spark):
    redactions = {
        "Write to jane.roe@mail.example.org today.": "Write to [EMAIL] today.",
        "😀 Zoë: 192.0.2.15, +44 20 7946 0958": "😀 Zoë: [IP], [PHONE]",
        "First line.\nPaid with 4111-1111-1111-1111 on Monday.": "First line.\nPaid with [CARD] on Monday.",
        "You can call (202) 555-0143 after noon.": "You can call [PHONE] after noon.",
        "Reach me via sam [at] example [dot] com please": "Reach me via [EMAIL] please",
        "We met Dr. Alex Moreau at 14 Linden Road yesterday.": "We met [NAME] at [ADDRESS] yesterday.",
        "It was signed by Øyvind Tarbell today.": "It was signed by [NAME] today.",
        "The SSN 000-12-3456 was leaked.": "The SSN [NATIONAL_ID] was leaked.",
        'Set password = "x8Kq2LmZ09pTvB4nYw7Rd1Ce" first.': 'Set password = "[SECRET]" first.',
    }
    non_pii_texts = [
        "Version 3.12.1 was released on 2023-12-08 and costs $1,299.99.",
        "Order 4111111111111112 has 3 parts, see pages 10-12.",
        "In 1999 about 45.5% of 12,000,000 people agreed.",
        None,
    ]
    expected = corpus.with_ids([*redactions.values(), *non_pii_texts])
    assert_same_rows(
        pii.redact(
            corpus.create_documents_df(
                spark, corpus.with_ids([*redactions, *non_pii_texts])
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "line, names",
    [
        ("Hello, my name is Robin Castellan and I live here.", ["Robin Castellan"]),
        ("Dear Émile Varnier, thank you.", ["Émile Varnier"]),
        ("Dear Dr. Okonwe, thank you.", ["Dr. Okonwe"]),
        ("Kind regards, Sam Holloway", ["Sam Holloway"]),
        ("Dear Customer, your parcel is late.", []),
        ("The Pacific Ocean is dear to me.", []),
    ],
)
def test_detects_names_after_context_cues(line, names):
    predicted = pii.predict_spans(pii.default_model(), [line])
    assert [(kind, line[start:end]) for _, kind, start, end in predicted] == [
        ("name", name) for name in names
    ]


def test_fit_model_learns_custom_format(spark):
    rows = [
        (f"staff badge QX/{1000 + 7 * n}/Z was seen", [("national_id", 12, 21)])
        for n in range(60)
    ]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    line = "my badge KT/9921/B broke"
    assert list(pii.predict_spans(pii.default_model(), [line])) == []
    assert list(pii.predict_spans(pii.fit_model(labelled_df), [line])) == [
        (0, "national_id", 9, 18)
    ]


def test_report_includes_every_pattern_match(spark, small_dir, tmp_path):
    overlapping = (
        "+4111 1111 1111 116 and 10.0.0.1@host.example\n4111111111111111@bank.example"
    )
    long_texts = [
        corpus.generate_text(1, 50_000) + " end@last.example",
        "1 2 " * 20_000,
    ]
    extra_rows = enumerate([*corpus.EDGE_CASE_TEXTS, overlapping, *long_texts], 10_000)
    rows = [
        *corpus.read_rows(small_dir),
        *extra_rows,
        (None, overlapping),
        (None, overlapping),
    ]
    report = jobs.personal_data_report(
        spark, corpus.write_table(tmp_path, "documents", rows)
    ).collect()

    def build_expected_row(doc_id, text):
        spans = plain.find_pii_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in plain.PII_PATTERNS)
        return (
            doc_id,
            *counts,
            plain.sha256(",".join("%s:%d:%d" % span for span in spans)),
        )

    assert_same_rows(
        [row[:-1] for row in report], [build_expected_row(*row) for row in rows]
    )
    text_by_id = dict(rows)
    for row in report:
        assert {
            "%s:%d:%d" % span for span in plain.find_pii_spans(text_by_id[row.doc_id])
        } <= set(row.spans.split(","))


def test_patterns_avoid_quadratic_time_on_long_runs():
    text = "a" * 500_000 + " " + "7" * 500_000 + " " + "0" * 5_000 + "1.2.3.4"
    assert [span.kind for span in pii.find_pattern_spans(text)] == ["ip"]
