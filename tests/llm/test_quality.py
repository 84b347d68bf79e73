"""Tests for document quality filtering. The noisy and repetitive texts are synthetic."""

import random

from pyspark.sql import functions as F

from salescast.llm import jobs, quality
from tests.llm import corpus, plain
from tests.support.compare import assert_same_rows


def test_line_filters_remove_noise_and_preserve_prose(spark):
    body = corpus.generate_text(1, 300)
    noisy_lines = {
        "Home | Products | About us | Contact": (1, 0, 0),
        "Shop > Garden > Tools.": (1, 0, 0),
        "« Back to top »": (1, 0, 0),
        "© 2020 Example Ltd. All Rights Reserved.": (0, 1, 0),
        "This site uses cookies.": (0, 1, 0),
        "a heading without an end": (0, 0, 1),
        "BUY!! NOW!! CHEAP!!": (0, 0, 1),
        "one### two$$$ three.": (0, 0, 1),
    }
    prose = [
        'They said "stop."',
        "A sentence. And a fragment",
        "If x > y then the first branch runs to its end.",
    ]
    prose += ["Really!!", "文です。", "", " "]
    lines = [*noisy_lines, *prose]
    result_df = quality.assess(
        corpus.create_documents_df(
            spark, corpus.with_ids(f"{body}\n{line}\nEnd." for line in lines)
        )
    )
    expected = [
        (f"{body}\nEnd.", *counts, len(line), True)
        for line, counts in noisy_lines.items()
    ]
    expected += [(f"{body}\n{line}\nEnd.", 0, 0, 0, 0, True) for line in prose]
    columns = [
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
        "kept",
    ]
    assert [
        tuple(row) for row in result_df.orderBy("doc_id").select(columns).collect()
    ] == expected


def test_thresholds_are_inclusive(spark):
    line_70_chars = (
        "one two three four five six seven eight nine ten".ljust(69, "x") + "."
    )
    unique_words = [f"w{i}" for i in range(45)]
    expected_by_text = {
        f"{line_70_chars}\n{'y' * 30}": (False, True),
        f"{line_70_chars}\n{'y' * 31}": (False, False),
        "a b c d e f g h i j.": (False, True),
        "a b c d e f g h i.": (True, False),
        " ".join(unique_words[:5] + unique_words) + ".": (False, True),
        " ".join(unique_words[:5] + unique_words[:-1]) + ".": (True, False),
    }
    result_df = quality.assess(
        corpus.create_documents_df(spark, corpus.with_ids(expected_by_text))
    )
    assert {
        row.text: (row.base_failed, row.kept) for row in result_df.collect()
    } == expected_by_text


def test_metrics_match_reference(spark, small_dir, tmp_path):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "b\n", "#\t"], k=length))
        for length in range(60)
    ]
    extra_rows = enumerate(
        [
            *corpus.EDGE_CASE_TEXTS,
            *repetitive_texts,
            corpus.generate_text(2, 150_000, vocabulary=12),
        ],
        10_000,
    )
    rows = [
        *corpus.read_rows(small_dir),
        *extra_rows,
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    report = jobs.quality_report(
        spark, corpus.write_table(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows(
        [row[:7] for row in report],
        [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in report)


def test_filter_decisions_agree_with_quality_labels(spark, medium_dir):
    labelled_df = jobs.quality_report(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.95 and pass_rate_by_label[0] < 0.1
