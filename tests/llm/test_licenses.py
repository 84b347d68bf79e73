import random

import pytest

from salescast.llm import jobs
from salescast.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from salescast.llm.licenses import containment_join, scan_licenses
from tests.llm import corpus, plain
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_containment_join_matches_brute_force(spark, min_percent):
    rng = random.Random(min_percent)
    vocabulary = [f"w{index}" for index in range(30)]

    def sample_words(max_words):
        return sorted(
            set(
                rng.choices(
                    vocabulary, weights=range(30, 0, -1), k=rng.randint(1, max_words)
                )
            )
        )

    templates = [
        LicenseTemplate(f"t{index}", "family", " ".join(sample_words(12)))
        for index in range(15)
    ]
    blocks = [
        (block_id, [*sample_words(40), "stranger"]) for block_id in range(300)
    ] + [(300, [])]
    expected = []
    for block_id, block_words in blocks:
        for template in templates:
            template_words = set(template.text.split())
            overlap = len(template_words.intersection(block_words))
            if 100 * overlap >= min_percent * len(template_words):
                expected.append(
                    (block_id, template.label, overlap, overlap / len(template_words))
                )

    pairs_df = containment_join(
        spark.createDataFrame(blocks, "block int, words array<string>"),
        templates,
        min_percent,
    )
    assert len(expected) > 100
    assert_same_rows(
        pairs_df.select("block", "label", "overlap", "containment"), expected
    )


def test_detects_every_notice_regardless_of_offset_and_line_wrapping(spark):
    labeled_texts = [
        (
            template.label,
            "word " * offset
            + template.text.upper().replace(" ", "\n * ")
            + " more" * 40,
        )
        for template in TEMPLATES
        for offset in range(0, 70, 3)
    ]
    results = scan_licenses(
        corpus.create_documents_df(
            spark, corpus.with_ids(text for _, text in labeled_texts)
        )
    ).collect()
    assert {row.doc_id: {match.label for match in row.matches} for row in results} == {
        doc_id: {label} for doc_id, (label, _) in enumerate(labeled_texts)
    }


def test_report_returns_expected_labels_and_scores(spark, tmp_path):
    reworded_notice = (
        "Redistribution and use in source and binary forms, with or without changes, are permitted "
        "provided that the following conditions are met"
    )
    texts = [
        "Shared under the MIT license, and again UNDER THE MIT LICENSE. Also CC-BY-NC",
        reworded_notice,
        "Released under the Apache license.",
        "under the mit licensed",
        None,
    ]
    expected = [
        (0, 15, 3, 1, 12, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 21, 0, None, None, "", "bsd", 18 / 19),
        (2, 5, 0, None, None, "", "", 0.0),
        (3, 4, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]
    data_dir = corpus.write_table(tmp_path, "documents", corpus.with_ids(texts))
    assert_same_rows(jobs.license_report(spark, data_dir), expected)


def test_phrase_positions_match_brute_force(spark, small_dir, tmp_path):
    extra_rows = enumerate(
        [
            *corpus.EDGE_CASE_TEXTS,
            corpus.generate_text(1, 100_000) + " Apache License, Version 2.0",
        ],
        10_000,
    )
    rows = [
        *corpus.read_rows(small_dir),
        *extra_rows,
        (None, "cc by nc"),
        *[(-1, "cc by nc cc by nc")] * 2,
    ]

    def build_expected_row(doc_id, text):
        words = plain.extract_normalized_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start, ngram in enumerate(plain.windows(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )

    report_df = jobs.license_report(
        spark, corpus.write_table(tmp_path, "documents", rows)
    )
    assert_same_rows(
        report_df.drop("labels", "score"), [build_expected_row(*row) for row in rows]
    )
