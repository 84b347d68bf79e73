"""Tests for benchmark contamination detection. The benchmark items are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from salescast.llm import jobs
from salescast.llm.decontamination import find_contamination
from tests.llm import corpus, plain
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("automaton_bytes", [40, 4 << 20])
def test_span_offsets_refer_to_original_text(spark, automaton_bytes):
    benchmark_df = spark.createDataFrame(
        [
            ("q1", "Which café is the oldest in town?", "Zoë's"),
            ("q2", "two plus two", None),
        ],
        "item_id string, question string, answer string",
    )
    text = (
        "😀 Quiz:  WHICH café -- is the\noldest, in Rome? Zoë’s or Zoë's? Two plus two!"
    )
    docs_df = corpus.create_documents_df(
        spark, [(1, text), (2, "two plus"), (3, "two"), (4, "network plus twofold")]
    )
    contaminated_row, *clean_rows = sorted(
        find_contamination(
            docs_df, benchmark_df, ["question", "answer"], 4, automaton_bytes
        ).collect()
    )
    passages = [text[start:end] for start, end in contaminated_row.spans]
    assert passages == ["WHICH café -- is the\noldest, in", "Zoë's? Two plus two"]
    assert (
        contaminated_row.n_words,
        contaminated_row.n_hit,
        contaminated_row.item_ids,
    ) == (16, 11, ["q1", "q2"])
    assert [(row.n_hit, row.spans, row.item_ids) for row in clean_rows] == [
        (0, [], [])
    ] * 3


@pytest.mark.parametrize("automaton_bytes", [20_000, 4 << 20])
def test_contamination_matches_reference_implementation(spark, automaton_bytes):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = corpus.with_ids(
        [*(random_text(rng.randint(4, 30)) for _ in range(40)), *corpus.EDGE_CASE_TEXTS]
    )
    items += [(3, items[4][1]), items[5], (None, "an item without id")]
    rows = corpus.with_ids(
        [
            *(random_text(n_words) for n_words in range(200)),
            *corpus.EDGE_CASE_TEXTS,
            random_text(100_000),
        ]
    )
    rows += [(None, "AN item, without id"), rows[150]]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        corpus.create_documents_df(spark, rows),
        benchmark_df,
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        plain.measure_contamination(rows, items),
    )


def test_handles_long_text_repeating_instruction_shared_by_many_items(spark):
    instruction = "read the question below and choose the best of the four answers "
    benchmark_df = spark.range(20_000).select(
        F.col("id").alias("item_id"), F.lit(instruction).alias("text")
    )
    (row,) = find_contamination(
        corpus.create_documents_df(spark, [(1, instruction * 50_000)]), benchmark_df
    ).collect()
    assert (row.n_words, row.n_hit, len(row.spans)) == (600_000, 600_000, 1)
    assert row.item_ids == sorted(map(str, range(20_000)))


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        corpus.create_documents_df(spark, [(1, "some words")]),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "item_ids", "spans"), [(2, 0, [], [])]
    )


def test_report_matches_reference_on_sample_data(spark, small_dir):
    benchmark_items = corpus.read_rows(small_dir, "benchmark", ["item_id", "text"])
    reference_rows = plain.measure_contamination(
        corpus.read_rows(small_dir), benchmark_items
    )
    expected = [
        (id, n_words, n_hit, len(item_ids), plain.sha256(",".join(item_ids)), n_hit > 0)
        for id, n_words, n_hit, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.contamination_report(spark, small_dir).drop("spans"), expected
    )
