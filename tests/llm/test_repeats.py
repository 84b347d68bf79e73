import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.llm import jobs, prefix_free
from salescast.llm.repeats import remove_repeats
from tests.llm import corpus, plain
from tests.support.compare import assert_same_rows, get_executed_plan

REPETITIVE_INPUTS = st.lists(
    st.binary(min_size=1, max_size=40), min_size=1, max_size=4
).flatmap(
    lambda fragments: st.lists(st.sampled_from(fragments), min_size=1, max_size=30).map(
        b"".join
    )
)


def removed(spark, rows, **options):
    result = remove_repeats(
        corpus.create_documents_df(spark, rows), **options
    ).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    ]


@settings(max_examples=300, deadline=None)
@given(data=REPETITIVE_INPUTS, depth=st.sampled_from([1, 3, 10, 50, 10_000]))
def test_prefix_free_suffix_sort_matches_naive_sort(data, depth):
    order = prefix_free.argsort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth
    )
    assert sorted(order) == list(range(len(data)))
    assert [data[start : start + depth] for start in order] == sorted(
        data[start : start + depth] for start in range(len(data))
    )


def test_repeated_text_barely_increases_dictionary_size():
    text = corpus.generate_text(0, 500).encode()
    single_parse, repeated_parse = (
        prefix_free.parse(np.frombuffer(text * copies, np.uint8)) for copies in (1, 100)
    )
    assert len(repeated_parse.dictionary) < 1.1 * len(single_parse.dictionary)


def test_remove_repeats_matches_hand_computed_results(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "ijklmnop"),
        (3, "XabcdeYabcdZ"),
        (4, "fghijk"),
        (5, "abcdeijklm"),
        (6, "qrstuqrstu"),
        (7, "cdeYa"),
    ]
    expected = [
        (1, 8, [], b"abcdefgh"),
        (2, 8, [], b"ijklmnop"),
        (3, 12, [(1, 6)], b"XYabcdZ"),
        (4, 6, [], b"fghijk"),
        (5, 10, [(0, 10)], b""),
        (6, 10, [], b"qrstuqrstu"),
        (7, 5, [(0, 5)], b""),
    ]
    assert_same_rows(removed(spark, rows, min_bytes=5), expected)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"chunk_bytes": 30_000, "hot_anchor_uses": 3},
        {"min_bytes": 13, "hot_anchor_uses": 1},
        {"min_bytes": 1},
    ],
)
def test_remove_repeats_matches_reference_across_options(spark, options):
    rng = random.Random(0)
    passages = [corpus.generate_text(seed, 60) for seed in range(6)]

    def sample_excerpt():
        passage = rng.choice(passages)
        start = rng.randrange(200)
        return passage[start : start + rng.randrange(30, 120)]

    texts = [
        "".join(
            rng.choice([sample_excerpt(), corpus.generate_text(rng.random(), 9)])
            for _ in range(5)
        )
        for _ in range(200)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS * 2,
        *[passages[0]] * 100,
        "ab" * 100_000,
        "ba" * 40,
    ]
    texts += [corpus.generate_text(7, 30_000), corpus.generate_text(7, 20_000)]
    rows = list(zip(rng.sample(range(-1_000, 1_000), len(texts)), texts))
    rows += [
        (None, passages[1]),
        (None, corpus.generate_text(8)),
        (None, corpus.generate_text(8)),
        *[(2_000, corpus.generate_text(9))] * 2,
    ]
    assert_same_rows(
        removed(spark, rows, **options),
        plain.remove_duplicate_spans(rows, options.get("min_bytes", 50)),
    )


def test_report_matches_reference_and_scans_input_once(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            plain.sha256(retained_bytes),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in plain.remove_duplicate_spans(
            corpus.read_rows(small_dir)
        )
    ]
    report_df = jobs.repeated_passage_report(spark, small_dir)
    assert_same_rows(report_df, expected)
    assert get_executed_plan(report_df).count("FileScan") == 1
