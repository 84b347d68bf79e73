import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.llm import jobs, jobs_sql, minhash, near_duplicates
from salescast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import corpus, plain
from tests.support.compare import assert_matches_sql, assert_same_rows


def generate_near_duplicates(seed):
    """Generate randomly edited text variants, with many pairs just above or below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for group_id in range(12):
        variants = [
            corpus.generate_text(f"{seed} {group_id}", rng.choice([20, 60, 150]))
        ]
        for _ in range(20):
            variants.append(
                corpus.replace_random_words(
                    rng.choice(variants), rng.random(), rng.randint(1, 8)
                )
            )
        texts += variants
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("size", [10, 100, 2_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (200, size), np.uint64)
    offset = size // 10
    set_sizes = np.full(200, size - size // 10)
    left, right = (
        minhash.compute_signatures(subset.ravel(), set_sizes, 240)
        for subset in (hashes[:, offset:], hashes[:, :-offset])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert not (left[1:] == left[:-1]).any()


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_groups_match_brute_force(spark, shingle_words):
    rows = [
        *generate_near_duplicates(shingle_words),
        *enumerate(corpus.EDGE_CASE_TEXTS * 2, 20_000),
    ]
    result_df = near_duplicate_groups(
        corpus.create_documents_df(spark, rows), SimilarityConfig(shingle_words)
    )
    assert_same_rows(result_df, plain.find_near_duplicate_groups(rows, shingle_words))


def test_finds_pairs_missed_by_star_edges(spark, monkeypatch):
    def empty_star_edges(members_df):
        return members_df.select("doc_id", F.col("doc_id").alias("other")).limit(0)

    monkeypatch.setattr(near_duplicates, "_star_edges", empty_star_edges)
    rows = generate_near_duplicates(7)
    result_df = near_duplicate_groups(
        corpus.create_documents_df(spark, rows), SimilarityConfig(2)
    )
    assert_same_rows(result_df, plain.find_near_duplicate_groups(rows, 2))


def test_large_buckets_need_few_comparisons_per_document(
    spark, monkeypatch, as_if_large
):
    original = corpus.generate_text("original", 200)
    shared_passage = corpus.generate_text("passage", 100)
    texts = [
        corpus.replace_random_words(original, seed, seed % 10) for seed in range(1_000)
    ] + [corpus.generate_text("copy")] * 1_000
    texts += [
        f"{shared_passage} {corpus.generate_text(seed, 25)}" for seed in range(1_000)
    ]
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(edges_df, *args):
        comparison_counts.append(edges_df.count())
        return original_confirmed(edges_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    groups_df = near_duplicate_groups(
        corpus.create_documents_df(spark, corpus.with_ids(texts)), SimilarityConfig(2)
    )
    expected = [0] * 1_000 + [1_000] * 1_000 + list(range(2_000, 3_000))
    assert [row.component_id for row in sorted(groups_df.collect())] == expected
    assert sum(comparison_counts) < 5 * len(texts)


def test_similarity_threshold_and_edge_cases(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A b c d e f"),
        (3, "a b c d x"),
        (4, "alone"),
        (5, " ALONE\n"),
        (6, None),
        (7, ""),
        (8, "same row twice"),
        (8, "same row twice"),
        (None, "a b c d e"),
    ]
    expected = [
        (1, 4, 1),
        (2, 5, 1),
        (3, 4, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 0, 6),
        (7, 0, 7),
    ]
    expected += [(8, 2, 8), (8, 2, 8), (None, 4, None)]
    docs_df = corpus.create_documents_df(spark, rows)
    assert_same_rows(
        near_duplicate_groups(docs_df, SimilarityConfig(2)),
        [(*row, row[0] == row[2]) for row in expected],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df, SimilarityConfig(2)),
        {row for row in rows if row[0] not in (2, 5)},
    )


def test_deduplicates_skewed_and_null_ids_without_broadcast(spark, as_if_large):
    hot_key_row = (1, corpus.generate_text("resent"))
    copied_row = (2, corpus.generate_text("copied"))
    null_id_rows = [(None, corpus.generate_text(seed, 10)) for seed in range(300)]
    rows = [
        *[hot_key_row] * 600,
        (1, "another text"),
        copied_row,
        *[(3, copied_row[1])] * 5,
        *null_id_rows,
        *null_id_rows,
    ]
    deduplicated_df = drop_near_duplicates(corpus.create_documents_df(spark, rows))
    assert_same_rows(
        deduplicated_df, [hot_key_row, (1, "another text"), copied_row, *null_id_rows]
    )


def test_rejects_lsh_bands_incompatible_with_threshold():
    SimilarityConfig(min_percent=50, bands=80, rows=3)
    with pytest.raises(ValueError, match="would miss"):
        SimilarityConfig(min_percent=50)


def test_report_matches_sql_on_sample_data(spark, small_dir):
    assert_matches_sql(
        jobs.near_duplicate_report(spark, small_dir),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        small_dir,
    )
